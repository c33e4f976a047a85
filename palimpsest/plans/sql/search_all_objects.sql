-- Each term with every visible object that contains it, case ignored.
WITH overlay AS (
WITH mirror AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1)
SELECT coalesce(s.employee_id, e.employee_id) AS employee_id, coalesce(e.first_name, s.first_name) AS first_name, coalesce(e.department, s.department) AS department, coalesce(e.department_id, s.department_id) AS department_id, coalesce(e.hire_date, s.hire_date) AS hire_date, coalesce(e.salary, s.salary) AS salary, coalesce(e.status, s.status) AS status
FROM mirror s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id
WHERE NOT coalesce(e.is_deleted, false)
),
departments AS (
SELECT coalesce(s.department_id, e.department_id) AS department_id,
  coalesce(e.department_name, s.department_name) AS department_name, coalesce(e.cost_center, s.cost_center) AS cost_center,
  CASE WHEN coalesce(e.is_new, false) THEN 'app-created' WHEN e.department_id IS NOT NULL THEN 'app-edited' ELSE 'source' END AS object_origin
FROM department s FULL OUTER JOIN department_write e ON s.department_id = e.department_id
WHERE NOT coalesce(e.is_deleted, false)
),
objects AS (
  SELECT 'employee' AS object_type, employee_id AS object_id, first_name AS title, [employee_id, first_name, department] AS texts FROM overlay
  UNION ALL SELECT 'department', department_id, department_name, [department_id, department_name] FROM departments
  UNION ALL SELECT 'project', project_id, project_name, [project_id, project_name] FROM project
)
SELECT term, object_type, object_id, title
FROM objects, (SELECT unnest(['ember', 'ÑU', '042', '_', '%']) AS term)
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(texts) AS value) WHERE contains(lower(value), lower(term)))
