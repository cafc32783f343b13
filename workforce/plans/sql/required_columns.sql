-- Which of the eight required columns the absence table has.
SELECT CAST(r.position AS INTEGER) AS position, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'absence_events' AND c.column_name = r.column_name) AS present
FROM (VALUES (1, 'work_date'), (2, 'badge'), (3, 'name'), (4, 'code'), (5, 'section'),
             (6, 'event'), (7, 'absent_hours'), (8, 'base_hours')) AS r(position, column_name)
