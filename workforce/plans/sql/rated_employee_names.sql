-- Distinct rated names in code point order.
WITH rated AS (
  SELECT s.employee_id, s.name FROM staff s
  WHERE EXISTS (SELECT 1 FROM skill_ratings r JOIN job_roles j ON j.role_id = r.role_id
                WHERE r.employee_id = s.employee_id)
)
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, name
FROM (SELECT DISTINCT name FROM rated)
