-- Records whose level differs from the pair's previous record.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
),
p AS (
  SELECT rating_id, employee_id, role_id,
         lag(level) OVER (PARTITION BY employee_id, role_id ORDER BY rating_id) AS old_level,
         level AS new_level, rated_at
  FROM recs
)
SELECT * FROM p WHERE old_level IS NULL OR old_level <> new_level
