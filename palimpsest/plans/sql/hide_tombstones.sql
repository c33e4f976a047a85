-- Pairs without a tombstone and which side each came from.
SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, s.employee_id IS NOT NULL AS in_source, e.employee_id IS NOT NULL AS has_edit
FROM employee_base s FULL OUTER JOIN employee_app_changes e ON s.employee_id = e.employee_id
WHERE NOT coalesce(e.is_deleted, false)
