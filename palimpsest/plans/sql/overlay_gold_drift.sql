-- Keys whose live view differs from the analytic view (both over the latest source rows).
WITH mirror AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1),
live AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM mirror s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false)),
gold AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM mirror s FULL OUTER JOIN employee_app_changes e ON s.employee_id = e.employee_id WHERE NOT coalesce(e.is_deleted, false)),
j AS (SELECT coalesce(l.employee_id, g.employee_id) AS employee_id, l.employee_id IS NOT NULL AS in_live, g.employee_id IS NOT NULL AS in_analytic,
  CASE WHEN l.employee_id IS NOT NULL AND g.employee_id IS NOT NULL THEN list_filter([
    CASE WHEN l.first_name IS DISTINCT FROM g.first_name THEN 'first_name' END,
    CASE WHEN l.department IS DISTINCT FROM g.department THEN 'department' END,
    CASE WHEN l.department_id IS DISTINCT FROM g.department_id THEN 'department_id' END,
    CASE WHEN l.hire_date IS DISTINCT FROM g.hire_date THEN 'hire_date' END,
    CASE WHEN l.salary IS DISTINCT FROM g.salary THEN 'salary' END,
    CASE WHEN l.status IS DISTINCT FROM g.status THEN 'status' END], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS differing
  FROM live l FULL OUTER JOIN gold g ON l.employee_id = g.employee_id)
SELECT * FROM j WHERE NOT (in_live AND in_analytic) OR len(differing) > 0
