-- The analytic view read back through the catalog equals the analytic view.
SELECT *, salary > 200000.00 AS is_high_risk FROM (
  SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM employee_base s FULL OUTER JOIN employee_app_changes e ON s.employee_id = e.employee_id
  WHERE NOT coalesce(e.is_deleted, false)
)
