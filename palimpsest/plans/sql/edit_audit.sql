-- Per key and column, values that differ between the durable edits and their merge with the live edits.
WITH incoming AS (SELECT * FROM employee_write),
after AS (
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
    CASE WHEN (i.employee_id IS NOT NULL AND (d.employee_id IS NULL OR d.src_updated_at IS NULL OR d.src_updated_at < i.updated_at)) THEN i.updated_at ELSE d.src_updated_at END AS src_updated_at
  FROM employee_app_changes d FULL OUTER JOIN incoming i ON d.employee_id = i.employee_id
),
j AS (SELECT a.employee_id, a.editor, a.src_updated_at AS changed_at,
  b.first_name AS b1, a.first_name AS a1, b.department AS b2, a.department AS a2, b.department_id AS b3, a.department_id AS a3,
  b.hire_date AS b4, a.hire_date AS a4, b.salary AS b5, a.salary AS a5, b.status AS b6, a.status AS a6,
  b.is_new AS b7, a.is_new AS a7, b.is_deleted AS b8, a.is_deleted AS a8
  FROM after a LEFT JOIN employee_app_changes b ON a.employee_id = b.employee_id)
SELECT employee_id, 'first_name' AS property, b1 AS before_value, a1 AS after_value, editor, changed_at FROM j WHERE b1 IS DISTINCT FROM a1
UNION ALL SELECT employee_id, 'department', b2, a2, editor, changed_at FROM j WHERE b2 IS DISTINCT FROM a2
UNION ALL SELECT employee_id, 'department_id', b3, a3, editor, changed_at FROM j WHERE b3 IS DISTINCT FROM a3
UNION ALL SELECT employee_id, 'hire_date', strftime(b4, '%Y-%m-%d'), strftime(a4, '%Y-%m-%d'), editor, changed_at FROM j WHERE b4 IS DISTINCT FROM a4
UNION ALL SELECT employee_id, 'salary', CAST(b5 AS VARCHAR), CAST(a5 AS VARCHAR), editor, changed_at FROM j WHERE b5 IS DISTINCT FROM a5
UNION ALL SELECT employee_id, 'status', b6, a6, editor, changed_at FROM j WHERE b6 IS DISTINCT FROM a6
UNION ALL SELECT employee_id, 'is_new', CAST(b7 AS VARCHAR), CAST(a7 AS VARCHAR), editor, changed_at FROM j WHERE b7 IS DISTINCT FROM a7
UNION ALL SELECT employee_id, 'is_deleted', CAST(b8 AS VARCHAR), CAST(a8 AS VARCHAR), editor, changed_at FROM j WHERE b8 IS DISTINCT FROM a8
