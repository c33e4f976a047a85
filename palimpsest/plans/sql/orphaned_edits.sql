-- Durable non-created edits whose source key is gone.
SELECT employee_id, is_deleted, editor, src_updated_at,
  ((first_name IS NOT NULL)::INT + (department IS NOT NULL)::INT + (department_id IS NOT NULL)::INT
   + (hire_date IS NOT NULL)::INT + (salary IS NOT NULL)::INT + (status IS NOT NULL)::INT) AS overrides
FROM employee_app_changes WHERE NOT is_new AND employee_id NOT IN (SELECT employee_id FROM employee_base)
