-- The role catalog numbered by id.
SELECT CAST(row_number() OVER (ORDER BY role_id) AS INTEGER) AS position, role_id, role
FROM job_roles
