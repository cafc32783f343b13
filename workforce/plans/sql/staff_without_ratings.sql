-- Staff with no record.
SELECT s.employee_id, s.name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM skill_ratings r JOIN job_roles j ON j.role_id = r.role_id
                  WHERE r.employee_id = s.employee_id)
