-- Summary of the run with the most source rows (ties: least id).
WITH run AS (SELECT _etl_run_id FROM employee_base WHERE _etl_run_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, _etl_run_id LIMIT 1)
SELECT max(_etl_run_id) AS _etl_run_id, count(*) AS row_count,
  sum(CASE WHEN employee_id IN ('emp-0000000042') THEN 1 ELSE 0 END)::BIGINT AS bumped_rows, min(_etl_ts) AS refreshed_at
FROM employee_base WHERE _etl_run_id = (SELECT _etl_run_id FROM run)
