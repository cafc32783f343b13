-- First recorded level per rated employee and every role, 0 without a record.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
),
first AS (
  SELECT employee_id, role_id, level FROM recs
  QUALIFY row_number() OVER (PARTITION BY employee_id, role_id ORDER BY rating_id) = 1
),
rated AS (SELECT DISTINCT employee_id FROM recs)
SELECT g.employee_id, j.role_id, j.role, CAST(coalesce(f.level, 0) AS INTEGER) AS first_level
FROM rated g CROSS JOIN job_roles j
LEFT JOIN first f ON f.employee_id = g.employee_id AND f.role_id = j.role_id
