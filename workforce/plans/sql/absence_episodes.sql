-- Absence episodes per badge: absent days numbered by the attended days before them.
WITH lines AS (
  SELECT DISTINCT ON (source_file, sheet_row) badge, name, section,
         CASE WHEN regexp_full_match(trim(work_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_strptime(trim(work_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(absent_hours), '-?\d+(\.\d+)?') THEN CAST(trim(absent_hours) AS DOUBLE) END AS a,
         CASE WHEN regexp_full_match(trim(base_hours), '-?\d+(\.\d+)?') THEN CAST(trim(base_hours) AS DOUBLE) END AS b
  FROM absence_events
),
kept AS (SELECT * FROM lines WHERE badge IS NOT NULL AND name IS NOT NULL AND section IS NOT NULL AND d IS NOT NULL),
days AS (SELECT badge, d, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b FROM kept GROUP BY badge, d),
runs AS (SELECT *, count(*) FILTER (WHERE a <= 0 AND b > 0) OVER (PARTITION BY badge ORDER BY d) AS run FROM days)
SELECT badge, min(d) AS start_date, max(d) AS end_date, count(*) AS absent_days, sum(a) AS absent_hours
FROM runs WHERE a > 0 GROUP BY badge, run
