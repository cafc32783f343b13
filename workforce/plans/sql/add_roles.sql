-- The catalog plus requested new names, numbered by first request time, then name.
WITH firsts AS (
  SELECT role, min(requested_at) AS first_at FROM role_requests
  WHERE role IS NOT NULL AND role <> ''
  GROUP BY role
),
fresh AS (SELECT * FROM firsts WHERE role NOT IN (SELECT role FROM job_roles WHERE role IS NOT NULL))
SELECT role_id, role FROM job_roles
UNION ALL
SELECT (SELECT coalesce(max(role_id), 0) FROM job_roles) + row_number() OVER (ORDER BY first_at, role), role
FROM fresh
