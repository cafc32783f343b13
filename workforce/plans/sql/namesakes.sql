-- Names held by two or more staff rows.
SELECT name, count(DISTINCT employee_id) AS employees, min(employee_id) AS first_id
FROM staff GROUP BY name HAVING count(*) >= 2
