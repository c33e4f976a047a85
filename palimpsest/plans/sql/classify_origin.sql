-- Origin of each visible live object.
SELECT employee_id, object_origin FROM (
WITH mirror AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1)
SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status,
  s.salary AS source_salary, e.salary AS salary_override,
  s.status AS source_status, e.status AS status_override,
  s.department_id AS source_department_id, e.department_id AS department_id_override,
  coalesce(e.is_new, false) AS is_new, coalesce(e.is_deleted, false) AS is_deleted,
  e.editor, e.updated_at,
  CASE WHEN coalesce(e.is_new, false) THEN 'app-created' WHEN e.employee_id IS NOT NULL THEN 'app-edited' ELSE 'source' END AS object_origin
FROM mirror s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id
WHERE NOT coalesce(e.is_deleted, false)
)
