-- Link creations with the first missing end.
WITH overlay AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1) s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false)), a AS (SELECT DISTINCT seq, employee_id, project_id FROM assignment_actions WHERE op = 'create')
SELECT a.seq, a.employee_id, a.project_id,
  CASE WHEN a.employee_id IS NULL OR a.employee_id NOT IN (SELECT employee_id FROM overlay) THEN 'missing_employee'
       WHEN a.project_id IS NULL OR a.project_id NOT IN (SELECT project_id FROM project) THEN 'missing_project' END AS error
FROM a
