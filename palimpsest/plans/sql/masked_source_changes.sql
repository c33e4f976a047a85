-- Source updates hidden by a durable override or a tombstone.
WITH feed AS (WITH rows AS (SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL),
rejected AS (SELECT DISTINCT _etl_run_id FROM rows GROUP BY _etl_run_id, employee_id HAVING count(*) > 1),
accepted AS (SELECT * FROM rows WHERE _etl_run_id NOT IN (SELECT _etl_run_id FROM rejected)),
winners AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC, _etl_run_id DESC) AS rk FROM accepted) WHERE rk = 1),
refreshed AS (SELECT * FROM employee_base WHERE employee_id NOT IN (SELECT employee_id FROM winners) UNION ALL SELECT * FROM winners),
before AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1),
after AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM refreshed) WHERE rk = 1)
SELECT coalesce(b.employee_id, a.employee_id) AS employee_id,
  CASE WHEN b.employee_id IS NULL THEN 'insert' WHEN a.employee_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  b.salary AS salary_before, a.salary AS salary_after, b.status AS status_before, a.status AS status_after
FROM before b FULL OUTER JOIN after a ON b.employee_id = a.employee_id
WHERE b.employee_id IS NULL OR a.employee_id IS NULL
   OR b.first_name IS DISTINCT FROM a.first_name OR b.department IS DISTINCT FROM a.department
   OR b.department_id IS DISTINCT FROM a.department_id OR b.hire_date IS DISTINCT FROM a.hire_date
   OR b.salary IS DISTINCT FROM a.salary OR b.status IS DISTINCT FROM a.status),
upd AS (SELECT f.*, d.is_deleted, d.salary AS o_salary, d.status AS o_status FROM feed f JOIN employee_app_changes d ON f.employee_id = d.employee_id WHERE f.change_type = 'update')
SELECT employee_id, 'salary' AS property, CAST(salary_after AS VARCHAR) AS source_after, CAST(o_salary AS VARCHAR) AS shown, is_deleted
FROM upd WHERE salary_before IS DISTINCT FROM salary_after AND (is_deleted OR o_salary IS NOT NULL)
UNION ALL
SELECT employee_id, 'status', status_after, o_status, is_deleted
FROM upd WHERE status_before IS DISTINCT FROM status_after AND (is_deleted OR o_status IS NOT NULL)
