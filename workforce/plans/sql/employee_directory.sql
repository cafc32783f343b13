-- Rated employees by lower-cased name, then id, with labels.
WITH rated AS (
  SELECT s.employee_id, s.name FROM staff s
  WHERE EXISTS (SELECT 1 FROM skill_ratings r JOIN job_roles j ON j.role_id = r.role_id
                WHERE r.employee_id = s.employee_id)
)
SELECT CAST(row_number() OVER (ORDER BY lower(name), employee_id) AS INTEGER) AS position,
       employee_id, name, CAST(employee_id AS VARCHAR) || ' - ' || name AS employee_label
FROM rated
