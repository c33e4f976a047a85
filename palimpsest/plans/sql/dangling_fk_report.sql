-- Visible employees whose department link is missing or deleted.
WITH overlay AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1) s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false))
SELECT * FROM (
  SELECT o.employee_id, o.department_id,
    CASE WHEN b.department_id IS NULL AND w.department_id IS NULL THEN 'missing' WHEN coalesce(w.is_deleted, false) THEN 'deleted' END AS reason
  FROM overlay o LEFT JOIN department b ON o.department_id = b.department_id LEFT JOIN department_write w ON o.department_id = w.department_id
  WHERE o.department_id IS NOT NULL
) WHERE reason IS NOT NULL
