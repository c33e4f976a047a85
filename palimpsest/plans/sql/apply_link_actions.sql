-- The link edit table after every logged link action, in seq order per pair.
WITH visible_emp AS (
  SELECT coalesce(s.employee_id, e.employee_id) AS employee_id
  FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC NULLS LAST, first_name DESC NULLS LAST, department DESC NULLS LAST, department_id DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM employee_base) WHERE rk = 1) s FULL OUTER JOIN employee_write e ON s.employee_id = e.employee_id
  WHERE NOT coalesce(e.is_deleted, false)
),
la AS (SELECT DISTINCT * FROM assignment_actions WHERE true),
lv AS (
  SELECT seq, ts, editor, op, employee_id, project_id, property,
    regexp_replace(role, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t_role, start_date AS raw_start,
    CASE
      WHEN op IS NULL OR op NOT IN ('create', 'edit', 'revert', 'delete') THEN false
      WHEN employee_id IS NULL OR project_id IS NULL THEN false
      WHEN op IN ('create', 'edit') AND start_date IS NOT NULL
        AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL) THEN false
      WHEN op IN ('create', 'edit') AND role IS NOT NULL
        AND NOT coalesce(length(regexp_replace(role, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) BETWEEN 1 AND 120, false) THEN false
      WHEN op = 'edit' AND role IS NULL AND start_date IS NULL THEN false
      WHEN op = 'revert' AND NOT coalesce(property IN ('role', 'start_date'), false) THEN false
      ELSE true
    END AS valid
  FROM la
),
lf AS (
  SELECT lv.*,
    CASE WHEN valid AND op IN ('create', 'edit') THEN t_role END AS n_role,
    CASE WHEN valid AND op IN ('create', 'edit') THEN TRY_CAST(raw_start AS DATE) END AS n_start_date,
    CASE WHEN valid THEN property END AS v_property,
    lv.employee_id IN (SELECT employee_id FROM visible_emp) AND lv.project_id IN (SELECT project_id FROM project) AS ends_ok,
    EXISTS (SELECT 1 FROM assignment_base b WHERE b.employee_id = lv.employee_id AND b.project_id = lv.project_id) AS in_base,
    w.employee_id IS NOT NULL AS has_row0, coalesce(w.is_deleted, false) AS is_deleted0
  FROM lv LEFT JOIN assignment_write w ON w.employee_id = lv.employee_id AND w.project_id = lv.project_id
),
l1 AS (
  SELECT *,
    coalesce(
      last_value(CASE WHEN valid AND op = 'create' AND ends_ok THEN true WHEN valid AND op = 'delete' THEN false END IGNORE NULLS)
        OVER (PARTITION BY employee_id, project_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
      (in_base OR has_row0) AND NOT is_deleted0) AS vis
  FROM lf
),
l2 AS (
  SELECT *, valid AND ((op = 'create' AND NOT vis AND ends_ok) OR (op IN ('edit', 'delete') AND vis)) AS acc FROM l1
),
ldecided AS (
  SELECT *,
    CASE
      WHEN NOT valid THEN 'invalid'
      WHEN op = 'create' THEN CASE WHEN vis THEN 'conflict' WHEN ends_ok THEN 'ok' ELSE 'not_found' END
      WHEN op IN ('edit', 'delete') THEN CASE WHEN vis THEN 'ok' ELSE 'not_found' END
      WHEN has_row0 OR coalesce(bool_or(acc) OVER (PARTITION BY employee_id, project_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) THEN 'ok'
      ELSE 'no_edit'
    END AS outcome
  FROM l2
),
lok AS (SELECT * FROM ldecided WHERE outcome = 'ok'),
lchanged AS (
  SELECT employee_id, project_id,
    arg_max({'v': CASE WHEN op = 'revert' THEN NULL ELSE n_role END}, seq)
      FILTER (WHERE op = 'create' OR (op = 'edit' AND n_role IS NOT NULL) OR (op = 'revert' AND v_property = 'role')) AS t_role,
    arg_max({'v': CASE WHEN op = 'revert' THEN NULL ELSE n_start_date END}, seq)
      FILTER (WHERE op = 'create' OR (op = 'edit' AND n_start_date IS NOT NULL) OR (op = 'revert' AND v_property = 'start_date')) AS t_start,
    arg_max({'d': op = 'delete'}, seq) FILTER (WHERE op IN ('create', 'delete')) AS life,
    arg_max({'n': NOT in_base}, seq) FILTER (WHERE op = 'create') AS created,
    arg_max({'e': editor}, seq).e AS last_editor, max(ts) AS last_ts
  FROM lok GROUP BY employee_id, project_id
),
new_links AS (
  SELECT coalesce(w.employee_id, c.employee_id) AS employee_id, coalesce(w.project_id, c.project_id) AS project_id,
    CASE WHEN c.t_role IS NOT NULL THEN c.t_role.v ELSE w.role END AS role,
    CASE WHEN c.t_start IS NOT NULL THEN c.t_start.v ELSE w.start_date END AS start_date,
    coalesce(c.created.n, w.is_new, false) AS is_new,
    CASE WHEN c.life IS NOT NULL THEN c.life.d ELSE coalesce(w.is_deleted, false) END AS is_deleted,
    CASE WHEN c.employee_id IS NOT NULL THEN c.last_editor ELSE w.editor END AS editor,
    CASE WHEN c.employee_id IS NOT NULL THEN c.last_ts ELSE w.updated_at END AS updated_at
  FROM assignment_write w FULL OUTER JOIN lchanged c ON w.employee_id = c.employee_id AND w.project_id = c.project_id
)
SELECT * FROM new_links
