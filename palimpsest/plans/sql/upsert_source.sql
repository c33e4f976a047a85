-- Upsert of the earliest refresh batch; a batch with a repeated key changes nothing.
WITH first_batch AS (SELECT _etl_run_id FROM employee_refresh GROUP BY _etl_run_id, _etl_ts ORDER BY _etl_ts, _etl_run_id LIMIT 1),
batch AS (SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL AND _etl_run_id = (SELECT _etl_run_id FROM first_batch)),
bad AS (SELECT count(*) > 0 AS rejected FROM (SELECT employee_id FROM batch GROUP BY employee_id HAVING count(*) > 1))
SELECT * FROM employee_base WHERE (SELECT rejected FROM bad) OR employee_id NOT IN (SELECT employee_id FROM batch)
UNION ALL SELECT * FROM batch WHERE NOT (SELECT rejected FROM bad)
