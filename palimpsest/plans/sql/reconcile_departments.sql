-- Reconciled departments with origin.
SELECT coalesce(s.department_id, e.department_id) AS department_id,
  coalesce(e.department_name, s.department_name) AS department_name, coalesce(e.cost_center, s.cost_center) AS cost_center,
  CASE WHEN coalesce(e.is_new, false) THEN 'app-created' WHEN e.department_id IS NOT NULL THEN 'app-edited' ELSE 'source' END AS object_origin
FROM department s FULL OUTER JOIN department_write e ON s.department_id = e.department_id
WHERE NOT coalesce(e.is_deleted, false)
