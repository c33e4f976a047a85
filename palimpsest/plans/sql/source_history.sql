-- Versions of each employee, from the changes in seq order, each counted once.
WITH once AS (
  SELECT DISTINCT employee_id, {'a': first_name, 'b': department, 'c': department_id, 'd': hire_date, 'e': salary, 'f': status} AS row,
    change_type = 'delete' AS gone, change_seq, changed_at
  FROM employee_feed
),
before AS (
  SELECT *, lag(gone, 1, true) OVER w AS absent, lag(row) OVER w AS old FROM once WINDOW w AS (PARTITION BY employee_id ORDER BY change_seq)
),
events AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY change_seq) AS valid_to
  FROM before WHERE CASE WHEN gone THEN NOT absent ELSE absent OR row IS DISTINCT FROM old END
)
SELECT employee_id, row.a AS first_name, row.b AS department, row.c AS department_id, row.d AS hire_date, row.e AS salary, row.f AS status,
  change_seq, changed_at AS valid_from, valid_to
FROM events WHERE NOT gone
