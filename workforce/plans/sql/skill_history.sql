-- Each employee's records numbered oldest first.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
)
SELECT employee_id,
       CAST(row_number() OVER (PARTITION BY employee_id ORDER BY rated_at, rating_id) AS INTEGER) AS position,
       rating_id, role, level, rated_at
FROM recs
