-- Each rated name's employee of the lowest rating_id.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
)
SELECT name, employee_id FROM recs
QUALIFY row_number() OVER (PARTITION BY name ORDER BY rating_id) = 1
