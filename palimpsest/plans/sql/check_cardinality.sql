-- Employees linked to two or more distinct projects.
WITH link_src AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, project_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, role DESC NULLS LAST, start_date DESC NULLS LAST) AS rk FROM assignment_base) WHERE rk = 1),
links AS (SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(s.project_id, e.project_id) AS project_id,
  coalesce(e.role, s.role) AS role, coalesce(e.start_date, s.start_date) AS start_date
  FROM link_src s FULL OUTER JOIN assignment_write e ON s.employee_id = e.employee_id AND s.project_id = e.project_id
  WHERE NOT coalesce(e.is_deleted, false))
SELECT employee_id, count(DISTINCT project_id) AS links FROM links GROUP BY employee_id HAVING count(DISTINCT project_id) > 1
