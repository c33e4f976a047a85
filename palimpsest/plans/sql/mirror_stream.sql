-- Latest change per key, keys whose latest change is a delete hidden.
SELECT employee_id, first_name, department, department_id, hire_date, salary, status, change_seq, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_seq DESC) AS rk FROM employee_feed)
WHERE rk = 1 AND change_type <> 'delete'
