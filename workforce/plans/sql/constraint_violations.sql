-- Broken keys, foreign keys, null columns and level range of the skills tables.
SELECT DISTINCT * FROM (
  SELECT 'job_roles' AS table_name, role_id AS row_id, 'duplicate_id' AS rule FROM job_roles
  WHERE role_id IN (SELECT role_id FROM job_roles GROUP BY role_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'job_roles', role_id, 'null_value' FROM job_roles WHERE role_id IS NULL OR role IS NULL
  UNION ALL
  SELECT 'job_roles', role_id, 'duplicate_role' FROM job_roles
  WHERE role IN (SELECT role FROM job_roles GROUP BY role HAVING count(*) > 1)
  UNION ALL
  SELECT 'staff', employee_id, 'duplicate_id' FROM staff
  WHERE employee_id IN (SELECT employee_id FROM staff GROUP BY employee_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'staff', employee_id, 'null_value' FROM staff WHERE employee_id IS NULL OR name IS NULL
  UNION ALL
  SELECT 'skill_ratings', rating_id, 'duplicate_id' FROM skill_ratings
  WHERE rating_id IN (SELECT rating_id FROM skill_ratings GROUP BY rating_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'skill_ratings', rating_id, 'null_value' FROM skill_ratings
  WHERE rating_id IS NULL OR employee_id IS NULL OR role_id IS NULL OR level IS NULL OR rated_at IS NULL
  UNION ALL
  SELECT 'skill_ratings', rating_id, 'orphan_employee' FROM skill_ratings r
  WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = r.employee_id)
  UNION ALL
  SELECT 'skill_ratings', rating_id, 'orphan_role' FROM skill_ratings r
  WHERE role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_roles j WHERE j.role_id = r.role_id)
  UNION ALL
  SELECT 'skill_ratings', rating_id, 'level_out_of_range' FROM skill_ratings
  WHERE level IS NOT NULL AND (level < 0 OR level > 5)
)
