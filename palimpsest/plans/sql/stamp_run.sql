-- Every refresh row stamped with run-0001 at 2026-03-01 00:00:00 UTC.
SELECT employee_id, first_name, department, department_id, hire_date, salary, status, 'run-0001' AS _etl_run_id, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS _etl_ts FROM employee_refresh
