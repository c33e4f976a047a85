-- The live edit table in its declared column order.
SELECT employee_id, first_name, department, department_id, hire_date, salary, status, is_new, is_deleted, editor, updated_at FROM employee_write
