-- New staff created by applied batches without an employee id.
WITH u AS (SELECT DISTINCT batch_id, submitted_at, employee_id, name, role, level FROM rating_updates),
rows AS (
  SELECT u.*, EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = u.employee_id) AS known,
         (SELECT min(j.role_id) FROM job_roles j WHERE j.role = u.role) AS role_id
  FROM u
),
b AS (
  SELECT batch_id, count(employee_id) = 0 AS is_new, max(employee_id) AS employee_id,
         CASE WHEN bool_or(employee_id IS NOT NULL AND NOT known) THEN 'unknown_employee'
              WHEN count(employee_id) = 0 AND (bool_or(name IS NULL OR name = '') OR count(DISTINCT name) > 1)
                   THEN 'missing_name'
              WHEN bool_or(role_id IS NULL) THEN 'unknown_role'
              WHEN bool_or(level IS NULL) THEN 'null_level' END AS reason,
         min(name) AS name, count(*) AS n
  FROM rows GROUP BY batch_id
),
base AS (
  SELECT greatest((SELECT coalesce(max(employee_id), 0) FROM staff),
                  (SELECT coalesce(max(employee_id), 0) FROM skill_ratings)) AS top
),
newids AS (
  SELECT batch_id, (SELECT top FROM base) + row_number() OVER (ORDER BY batch_id) AS new_id
  FROM b WHERE reason IS NULL AND is_new
),
validated AS (
  SELECT b.*, coalesce(b.employee_id, newids.new_id) AS target
  FROM b LEFT JOIN newids USING (batch_id)
)
SELECT batch_id, target AS employee_id, name FROM validated WHERE reason IS NULL AND is_new
