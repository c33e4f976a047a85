-- Every refresh row with a key, landed once.
SELECT * FROM employee_refresh WHERE employee_id IS NOT NULL
