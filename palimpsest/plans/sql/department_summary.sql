-- Figures of each visible department, and of the employees without one.
WITH overlay AS (
WITH mirror AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1)
SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
FROM mirror s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id
WHERE NOT coalesce(e.is_deleted, false)
),
departments AS (
SELECT coalesce(s.department_id, e.department_id) AS department_id,
  coalesce(e.department_name, s.department_name) AS department_name, coalesce(e.cost_center, s.cost_center) AS cost_center,
  CASE WHEN coalesce(e.is_new, false) THEN 'app-created' WHEN e.department_id IS NOT NULL THEN 'app-edited' ELSE 'source' END AS object_origin
FROM department s FULL OUTER JOIN department_write e ON s.department_id = e.department_id
WHERE NOT coalesce(e.is_deleted, false)
),
live_links AS (
WITH link_src AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, project_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, role DESC NULLS LAST, start_date DESC NULLS LAST) AS rk FROM assignment_base) WHERE rk = 1),
links AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(s.project_id, e.project_id) AS project_id,
  coalesce(e.role, s.role) AS role, coalesce(e.start_date, s.start_date) AS start_date
  FROM link_src s FULL OUTER JOIN assignment_write e ON s.employee_id = e.employee_id AND s.project_id = e.project_id
  WHERE NOT coalesce(e.is_deleted, false)), overlay AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1) s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false))
SELECT * FROM links WHERE employee_id IN (SELECT employee_id FROM overlay) AND project_id IN (SELECT project_id FROM project)
),
staff AS (SELECT employee_id, d.department_id, salary FROM overlay o LEFT JOIN departments d USING (department_id)),
staff_links AS (SELECT s.department_id, employee_id, project_id FROM staff s JOIN live_links USING (employee_id)),
rows AS (SELECT department_id, department_name FROM departments UNION ALL SELECT NULL, NULL WHERE EXISTS (FROM staff WHERE department_id IS NULL))
SELECT department_id, department_name,
  (SELECT count(*) FROM staff s WHERE s.department_id IS NOT DISTINCT FROM r.department_id) AS employees,
  (SELECT CAST(coalesce(sum(salary), 0) AS DECIMAL(22,2)) FROM staff s WHERE s.department_id IS NOT DISTINCT FROM r.department_id) AS payroll,
  (SELECT count(*) FROM staff s WHERE s.department_id IS NOT DISTINCT FROM r.department_id AND salary > 200000) AS high_risk,
  (SELECT count(DISTINCT employee_id) FROM staff_links s WHERE s.department_id IS NOT DISTINCT FROM r.department_id) AS staffed,
  (SELECT count(DISTINCT project_id) FROM staff_links s WHERE s.department_id IS NOT DISTINCT FROM r.department_id) AS projects
FROM rows r
