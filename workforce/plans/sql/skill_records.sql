-- Every rating of a known employee in a known role, with names.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
)
SELECT rating_id, employee_id, name, role, level, rated_at FROM recs
