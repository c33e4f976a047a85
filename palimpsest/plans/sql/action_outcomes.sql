-- The outcome of every distinct logged action.
WITH raw AS (SELECT DISTINCT * FROM employee_actions WHERE true),
p AS (
  SELECT *,
    regexp_replace(first_name, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t_first_name,
    regexp_replace(department, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t_department,
    regexp_replace(department_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t_department_id,
    regexp_replace(salary, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t_salary
  FROM raw
),
q AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CASE WHEN t_salary ILIKE '%e%' THEN TRY_CAST(TRY_CAST(t_salary AS DOUBLE) AS DECIMAL(38,10)) ELSE TRY_CAST(t_salary AS DECIMAL(38,10)) END END AS d_salary,
    regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(hire_date AS DATE) IS NOT NULL AS hire_ok
  FROM p
),
r AS (
  SELECT *,
    salary IS NULL OR (d_salary IS NOT NULL AND d_salary >= 0 AND d_salary <= 9999999999.99
      AND NOT regexp_full_match(t_salary, '-[0-9.]*[1-9].*')) AS salary_ok,
    status IS NULL OR status IN ('active', 'on_leave', 'terminated') AS status_ok,
    department_id IS NULL OR length(t_department_id) >= 1 AS depid_ok
  FROM q
),
v AS (
  SELECT seq, ts, editor, op, employee_id AS logged_key,
    CASE WHEN op = 'create' THEN coalesce(employee_id, 'app-' || CAST(seq AS VARCHAR)) ELSE employee_id END AS employee_id,
    property,
    CASE
      WHEN op IS NULL OR op NOT IN ('create', 'edit', 'revert', 'delete') THEN 'unknown op'
      WHEN op <> 'create' AND employee_id IS NULL THEN 'missing target key'
      WHEN op = 'create' AND employee_id IS NOT NULL AND NOT starts_with(employee_id, 'app-') THEN 'created key must start with app-'
      WHEN op = 'create' AND NOT coalesce(length(t_first_name) BETWEEN 1 AND 120, false) THEN 'first_name must be 1-120 characters'
      WHEN op = 'create' AND NOT coalesce(length(t_department) BETWEEN 1 AND 120, false) THEN 'department must be 1-120 characters'
      WHEN op = 'create' AND NOT coalesce(hire_ok, false) THEN 'hire_date must be a YYYY-MM-DD date'
      WHEN op IN ('create', 'edit') AND NOT salary_ok THEN 'salary must be a number from 0 to 9999999999.99'
      WHEN op IN ('create', 'edit') AND NOT status_ok THEN 'status must be active, on_leave or terminated'
      WHEN op IN ('create', 'edit') AND NOT depid_ok THEN 'department_id must not be blank'
      WHEN op = 'edit' AND salary IS NULL AND status IS NULL AND department_id IS NULL THEN 'edit gives no editable property'
      WHEN op = 'revert' AND NOT coalesce(property IN ('salary', 'status', 'department_id'), false) THEN 'revert names no editable property'
    END AS error,
    t_first_name, t_department, t_department_id, hire_date, d_salary, status
  FROM r
),
vv AS (
  SELECT seq, ts, editor, op, logged_key, employee_id, error IS NULL AS valid, error,
    CASE WHEN error IS NULL THEN property END AS property,
    CASE WHEN error IS NULL AND op = 'create' THEN t_first_name END AS first_name,
    CASE WHEN error IS NULL AND op = 'create' THEN t_department END AS department,
    CASE WHEN error IS NULL AND op IN ('create', 'edit') THEN t_department_id END AS department_id,
    CASE WHEN error IS NULL AND op = 'create' THEN CAST(hire_date AS DATE) END AS hire_date,
    CASE WHEN error IS NULL AND op IN ('create', 'edit') THEN CAST(round(d_salary, 2) AS DECIMAL(12,2)) END AS salary,
    CASE WHEN error IS NULL AND op = 'create' THEN coalesce(status, 'active') WHEN error IS NULL AND op = 'edit' THEN status END AS status
  FROM v
),
flags AS (
  SELECT vv.*,
    EXISTS (SELECT 1 FROM employee_base b WHERE b.employee_id = vv.employee_id) AS in_source,
    w.employee_id IS NOT NULL AS has_row0, coalesce(w.is_new, false) AS is_new0, coalesce(w.is_deleted, false) AS is_deleted0
  FROM vv LEFT JOIN employee_write w ON w.employee_id = vv.employee_id
),
s1 AS (
  SELECT *, in_source OR has_row0 AS init_born,
    coalesce(bool_or(valid AND op = 'create') OVER (PARTITION BY employee_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS created_before
  FROM flags
),
s2 AS (
  SELECT *, init_born OR created_before AS born, is_new0 OR (NOT init_born AND created_before) AS is_new_at FROM s1
),
s3 AS (
  SELECT *,
    is_deleted0 OR coalesce(bool_or(valid AND op = 'delete' AND born) OVER w, false) AS dead,
    has_row0 OR is_new_at OR coalesce(bool_or(valid AND op IN ('edit', 'delete') AND born) OVER w, false) AS has_row_at
  FROM s2
  WINDOW w AS (PARTITION BY employee_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
decided AS (
  SELECT *,
    CASE
      WHEN NOT valid THEN 'invalid'
      WHEN op = 'create' THEN CASE WHEN born THEN 'conflict' ELSE 'ok' END
      WHEN op IN ('edit', 'delete') THEN CASE WHEN born AND NOT dead THEN 'ok' ELSE 'not_found' END
      WHEN NOT has_row_at THEN 'no_edit'
      WHEN is_new_at THEN 'no_source'
      ELSE 'ok'
    END AS outcome
  FROM s3
)
SELECT seq, op, logged_key, employee_id, outcome FROM decided
