-- Per requested id: whether staff has it and how many ratings it removes.
SELECT i.employee_id,
       EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = i.employee_id) AS found,
       (SELECT count(*) FROM skill_ratings r WHERE r.employee_id = i.employee_id) AS ratings_removed
FROM (SELECT DISTINCT employee_id FROM staff_removals WHERE employee_id IS NOT NULL) i
