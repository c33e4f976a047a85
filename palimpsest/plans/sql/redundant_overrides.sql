-- Non-null live overrides equal to the latest source value, on visible objects.
WITH mirror AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1),
j AS (SELECT w.*, m.salary AS s_salary, m.status AS s_status, m.department_id AS s_department_id
      FROM employee_write w JOIN mirror m ON w.employee_id = m.employee_id WHERE NOT w.is_deleted)
SELECT employee_id, 'salary' AS property, CAST(salary AS VARCHAR) AS value, editor, updated_at FROM j WHERE salary = s_salary
UNION ALL SELECT employee_id, 'status', status, editor, updated_at FROM j WHERE status = s_status
UNION ALL SELECT employee_id, 'department_id', department_id, editor, updated_at FROM j WHERE department_id = s_department_id
