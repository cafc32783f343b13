-- Batch log after roles, batches and removals: status, reason, employee, ratings added.
WITH firsts AS (
  SELECT role, min(requested_at) AS first_at FROM role_requests
  WHERE role IS NOT NULL AND role <> '' GROUP BY role
),
fresh AS (SELECT * FROM firsts WHERE role NOT IN (SELECT role FROM job_roles WHERE role IS NOT NULL)),
catalog AS (
  SELECT role_id, role FROM job_roles
  UNION ALL
  SELECT (SELECT coalesce(max(role_id), 0) FROM job_roles) + row_number() OVER (ORDER BY first_at, role), role FROM fresh
),
u AS (SELECT DISTINCT batch_id, submitted_at, employee_id, name, role, level FROM rating_updates),
rows AS (
  SELECT u.*, EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = u.employee_id) AS known,
         (SELECT min(c.role_id) FROM catalog c WHERE c.role = u.role) AS role_id
  FROM u
),
b AS (
  SELECT batch_id, count(employee_id) = 0 AS is_new, max(employee_id) AS employee_id,
         CASE WHEN bool_or(employee_id IS NOT NULL AND NOT known) THEN 'unknown_employee'
              WHEN count(employee_id) = 0 AND (bool_or(name IS NULL OR name = '') OR count(DISTINCT name) > 1)
                   THEN 'missing_name'
              WHEN bool_or(role_id IS NULL) THEN 'unknown_role'
              WHEN bool_or(level IS NULL) THEN 'null_level' END AS reason,
         count(*) AS n
  FROM rows GROUP BY batch_id
),
base AS (
  SELECT greatest((SELECT coalesce(max(employee_id), 0) FROM staff),
                  (SELECT coalesce(max(employee_id), 0) FROM skill_ratings)) AS top
),
newids AS (
  SELECT batch_id, (SELECT top FROM base) + row_number() OVER (ORDER BY batch_id) AS new_id
  FROM b WHERE reason IS NULL AND is_new
)
SELECT b.batch_id,
       CASE WHEN b.reason IS NULL THEN 'applied' ELSE 'rejected' END AS status,
       b.reason,
       CASE WHEN b.reason IS NULL THEN coalesce(b.employee_id, newids.new_id)
            WHEN b.is_new THEN NULL ELSE b.employee_id END AS employee_id,
       CAST(CASE WHEN b.reason IS NULL THEN b.n ELSE 0 END AS BIGINT) AS ratings_added
FROM b LEFT JOIN newids USING (batch_id)
