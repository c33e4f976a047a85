-- Live rows the next bridge merge would write.
SELECT * FROM (
  SELECT w.employee_id,
    CASE WHEN d.employee_id IS NULL THEN 'new' WHEN d.src_updated_at IS NULL THEN 'untimed' WHEN d.src_updated_at < w.updated_at THEN 'newer' END AS reason,
    w.updated_at, d.src_updated_at,
    CASE WHEN d.src_updated_at < w.updated_at THEN epoch_us(w.updated_at) - epoch_us(d.src_updated_at) END AS lag_us
  FROM employee_write w LEFT JOIN employee_app_changes d ON w.employee_id = d.employee_id
) WHERE reason IS NOT NULL
