-- Source keys in two or more rows, with distinct versions and sorted run ids.
SELECT employee_id, count(*) AS copies,
  count(DISTINCT (employee_id, first_name, department, department_id, hire_date, salary, status, _etl_run_id, _etl_ts)) AS versions,
  coalesce(list_sort(list(DISTINCT _etl_run_id) FILTER (WHERE _etl_run_id IS NOT NULL)), []::VARCHAR[]) AS run_ids
FROM employee_base GROUP BY employee_id HAVING count(*) > 1
