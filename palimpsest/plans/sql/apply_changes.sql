-- Latest change per key applied to the latest source rows; deletes kept as tombstones.
WITH target AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1),
last AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_seq DESC) AS rk FROM employee_feed) WHERE rk = 1)
SELECT coalesce(t.employee_id, c.employee_id) AS employee_id,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.first_name ELSE t.first_name END AS first_name,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.department ELSE t.department END AS department,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.department_id ELSE t.department_id END AS department_id,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.hire_date ELSE t.hire_date END AS hire_date,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.salary ELSE t.salary END AS salary,
  CASE WHEN c.change_type = 'delete' THEN NULL WHEN c.employee_id IS NOT NULL THEN c.status ELSE t.status END AS status,
  c.change_seq, coalesce(c.change_type = 'delete', false) AS is_deleted
FROM target t FULL OUTER JOIN last c ON t.employee_id = c.employee_id
