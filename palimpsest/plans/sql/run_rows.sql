-- Rows of the run with the fewest source rows (ties: least id), in key order.
WITH run AS (SELECT _etl_run_id FROM employee_base WHERE _etl_run_id IS NOT NULL GROUP BY 1 ORDER BY count(*), _etl_run_id LIMIT 1)
SELECT * FROM employee_base WHERE _etl_run_id = (SELECT _etl_run_id FROM run) ORDER BY employee_id
