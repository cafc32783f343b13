-- Rated employees and average level per role at every month's end, each month from all records before its end.
WITH r AS (
  SELECT rating_id, employee_id, role_id, role, level, rated_at
  FROM skill_ratings JOIN job_roles USING (role_id) WHERE employee_id IN (SELECT employee_id FROM staff)
),
months AS (
  SELECT role_id, role, unnest(generate_series(date_trunc('month', min(rated_at)), (SELECT date_trunc('month', max(rated_at)) FROM r), INTERVAL 1 MONTH)) AS ms
  FROM r GROUP BY role_id, role
),
held AS (
  SELECT m.role_id, m.role, ms, employee_id, max_by(level, rating_id) AS level
  FROM months m JOIN r ON r.role_id = m.role_id AND rated_at < ms + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT role_id, role, strftime(ms, '%Y-%m') AS year_month, count(*) AS employees, avg(level) AS avg_level FROM held GROUP BY role_id, role, ms
