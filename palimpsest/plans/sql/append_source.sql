-- The source plus the earliest refresh batch's rows with a key.
WITH first_batch AS (SELECT _etl_run_id FROM employee_refresh GROUP BY _etl_run_id, _etl_ts ORDER BY _etl_ts, _etl_run_id LIMIT 1)
SELECT * FROM employee_base
UNION ALL SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL AND _etl_run_id = (SELECT _etl_run_id FROM first_batch)
