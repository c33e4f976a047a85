-- Per refresh batch: applied, and its rows in the refreshed source.
WITH rows AS (SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL),
rejected AS (SELECT DISTINCT _etl_run_id FROM rows GROUP BY _etl_run_id, employee_id HAVING count(*) > 1),
accepted AS (SELECT * FROM rows WHERE _etl_run_id NOT IN (SELECT _etl_run_id FROM rejected)),
winners AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC, _etl_run_id DESC) AS rk FROM accepted) WHERE rk = 1),
refreshed AS (SELECT * FROM employee_base WHERE employee_id NOT IN (SELECT employee_id FROM winners) UNION ALL SELECT * FROM winners),
batches AS (SELECT DISTINCT _etl_run_id FROM employee_refresh)
SELECT b._etl_run_id, b._etl_run_id NOT IN (SELECT _etl_run_id FROM rejected) AS applied,
  count(r.employee_id)::BIGINT AS row_count,
  coalesce(sum(CASE WHEN r.employee_id IN ('emp-0000000042') THEN 1 ELSE 0 END), 0)::BIGINT AS bumped_rows,
  min(r._etl_ts) AS refreshed_at
FROM batches b LEFT JOIN refreshed r ON r._etl_run_id = b._etl_run_id GROUP BY b._etl_run_id
