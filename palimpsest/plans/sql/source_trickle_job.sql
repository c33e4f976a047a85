-- The source plus every refresh row with a key from batches not landed before.
SELECT * FROM employee_base
UNION ALL SELECT * FROM employee_refresh
WHERE employee_id IS NOT NULL AND _etl_run_id NOT IN (SELECT _etl_run_id FROM employee_base WHERE _etl_run_id IS NOT NULL)
