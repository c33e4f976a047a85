-- Sync status of the durable table after the bridge merge.
WITH incoming AS (SELECT * FROM employee_write),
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
SELECT count(*) AS write_rows, max(src_updated_at) AS latest_source_update, max(synced_at) AS latest_bridge_sync FROM merged
