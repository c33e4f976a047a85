-- Reconciled links whose both ends are visible.
WITH link_src AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, project_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, role DESC NULLS LAST, start_date DESC NULLS LAST) AS rk FROM assignment_base) WHERE rk = 1),
links AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(s.project_id, e.project_id) AS project_id,
  coalesce(e.role, s.role) AS role, coalesce(e.start_date, s.start_date) AS start_date
  FROM link_src s FULL OUTER JOIN assignment_write e ON s.employee_id = e.employee_id AND s.project_id = e.project_id
  WHERE NOT coalesce(e.is_deleted, false)), overlay AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1) s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false))
SELECT * FROM links WHERE employee_id IN (SELECT employee_id FROM overlay) AND project_id IN (SELECT project_id FROM project)
