-- Live edits left after removing merged rows that override nothing.
SELECT * FROM employee_write w
WHERE NOT (NOT w.is_new AND NOT w.is_deleted AND w.first_name IS NULL AND w.department IS NULL AND w.department_id IS NULL
  AND w.hire_date IS NULL AND w.salary IS NULL AND w.status IS NULL
  AND EXISTS (SELECT 1 FROM employee_app_changes d WHERE d.employee_id = w.employee_id AND d.src_updated_at = w.updated_at))
