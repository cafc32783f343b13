-- Daily levels of the employee each name resolves to, numbered by day then role.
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
),
resolved AS (
  SELECT name, employee_id FROM recs
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY rating_id) = 1
)
SELECT d.name, d.employee_id,
       CAST(row_number() OVER (PARTITION BY d.name ORDER BY d.rated_on, d.role) AS INTEGER) AS position,
       d.role, d.rated_on, d.level, strftime(d.rated_on, '%d/%m/%Y') AS day_text
FROM daily d JOIN resolved r ON r.name = d.name AND r.employee_id = d.employee_id
