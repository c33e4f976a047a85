-- With both edit tables empty, the analytic view is the source itself.
SELECT employee_id, first_name, department, department_id, hire_date, salary, status, salary > 200000.00 AS is_high_risk FROM employee_base
