-- The refreshed materialized view equals the analytic view over the new source and new durable edits.
WITH rows AS (SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL),
rejected AS (SELECT DISTINCT _etl_run_id FROM rows GROUP BY _etl_run_id, employee_id HAVING count(*) > 1),
accepted AS (SELECT * FROM rows WHERE _etl_run_id NOT IN (SELECT _etl_run_id FROM rejected)),
winners AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC, _etl_run_id DESC) AS rk FROM accepted) WHERE rk = 1),
refreshed AS (SELECT * FROM employee_base WHERE employee_id NOT IN (SELECT employee_id FROM winners) UNION ALL SELECT * FROM winners),
incoming AS (SELECT * FROM employee_write),
merged AS (
  SELECT coalesce(d.employee_id, i.employee_id) AS employee_id,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.first_name ELSE d.first_name END AS first_name,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.department ELSE d.department END AS department,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.department_id ELSE d.department_id END AS department_id,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.hire_date ELSE d.hire_date END AS hire_date,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.salary ELSE d.salary END AS salary,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.status ELSE d.status END AS status,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.is_new ELSE d.is_new END AS is_new,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.is_deleted ELSE d.is_deleted END AS is_deleted,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.editor ELSE d.editor END AS editor,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.updated_at ELSE d.src_updated_at END AS src_updated_at,
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN TIMESTAMPTZ '2026-03-03 00:00:00+00' ELSE d.synced_at END AS synced_at
  FROM employee_app_changes d FULL OUTER JOIN incoming i ON d.employee_id = i.employee_id
)
SELECT *, salary > 200000.00 AS is_high_risk FROM (
  SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name,
    coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id,
    coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
  FROM refreshed s FULL OUTER JOIN merged e ON s.employee_id = e.employee_id
  WHERE NOT coalesce(e.is_deleted, false)
)
