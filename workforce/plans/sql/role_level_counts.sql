-- Grid rows per (role, level).
WITH recs AS (
  SELECT r.rating_id, r.employee_id, s.name, r.role_id, j.role, r.level, r.rated_at
  FROM skill_ratings r
  JOIN staff s ON s.employee_id = r.employee_id
  JOIN job_roles j ON j.role_id = r.role_id
),
cur AS (
  SELECT employee_id, role_id, level, rated_at
  FROM recs
  QUALIFY row_number() OVER (PARTITION BY employee_id, role_id ORDER BY rating_id DESC) = 1
),
rated AS (SELECT DISTINCT employee_id, name FROM recs),
grid AS (
  SELECT g.employee_id, g.name, j.role_id, j.role, CAST(coalesce(cur.level, 0) AS INTEGER) AS level
  FROM rated g CROSS JOIN job_roles j
  LEFT JOIN cur ON cur.employee_id = g.employee_id AND cur.role_id = j.role_id
)
SELECT role, level, count(*) AS employees FROM grid GROUP BY role, level
