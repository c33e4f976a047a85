-- Link edits with every live link of a deleted employee tombstoned.
WITH link_src AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, project_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, role DESC NULLS LAST, start_date DESC NULLS LAST) AS rk FROM assignment_base) WHERE rk = 1),
links AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(s.project_id, e.project_id) AS project_id,
  coalesce(e.role, s.role) AS role, coalesce(e.start_date, s.start_date) AS start_date
  FROM link_src s FULL OUTER JOIN assignment_write e ON s.employee_id = e.employee_id AND s.project_id = e.project_id
  WHERE NOT coalesce(e.is_deleted, false)),
doomed AS (SELECT employee_id, project_id FROM links WHERE employee_id IN (SELECT employee_id FROM employee_write WHERE is_deleted))
SELECT coalesce(w.employee_id, d.employee_id) AS employee_id, coalesce(w.project_id, d.project_id) AS project_id, w.role, w.start_date,
  coalesce(w.is_new, false) AS is_new, d.employee_id IS NOT NULL OR coalesce(w.is_deleted, false) AS is_deleted,
  CASE WHEN d.employee_id IS NOT NULL THEN 'cascade' ELSE w.editor END AS editor,
  CASE WHEN d.employee_id IS NOT NULL THEN TIMESTAMPTZ '2026-03-03 00:00:00+00' ELSE w.updated_at END AS updated_at
FROM assignment_write w FULL OUTER JOIN doomed d ON w.employee_id = d.employee_id AND w.project_id = d.project_id
