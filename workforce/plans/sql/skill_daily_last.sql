-- Last level per employee, role and day.
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
),
daily AS (
  SELECT employee_id, name, role, CAST(rated_at AS DATE) AS rated_on, level
  FROM recs
  QUALIFY row_number() OVER (PARTITION BY employee_id, role, CAST(rated_at AS DATE)
                             ORDER BY rated_at DESC, rating_id DESC) = 1
)
SELECT employee_id, role, rated_on, level, strftime(rated_on, '%d/%m/%Y') AS day_text FROM daily
