-- Each distinct requested role text with its exact-match id.
SELECT t.role, j.role_id
FROM (SELECT DISTINCT role FROM rating_updates) t
LEFT JOIN (SELECT role, min(role_id) AS role_id FROM job_roles GROUP BY role) j ON j.role = t.role
