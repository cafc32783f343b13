-- Absence, headcount and turnover of every section and month with absence lines.
WITH lines AS (
  SELECT DISTINCT ON (source_file, sheet_row) badge, name, section,
         CASE WHEN regexp_full_match(trim(work_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_strptime(trim(work_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(absent_hours), '-?\d+(\.\d+)?') THEN CAST(trim(absent_hours) AS DOUBLE) END AS a,
         CASE WHEN regexp_full_match(trim(base_hours), '-?\d+(\.\d+)?') THEN CAST(trim(base_hours) AS DOUBLE) END AS b
  FROM absence_events
),
kept AS (SELECT * FROM lines WHERE badge IS NOT NULL AND name IS NOT NULL AND section IS NOT NULL AND d IS NOT NULL),
hours AS (SELECT section, strftime(d, '%Y-%m') AS ym, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b FROM kept GROUP BY ALL),
s AS (
  SELECT section, status, exit_reason,
         CASE WHEN regexp_full_match(trim(hired_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(hired_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS h,
         CASE WHEN regexp_full_match(trim(exited_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(exited_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS x
  FROM employment_spells
),
c AS (SELECT * FROM s WHERE status IS DISTINCT FROM 'I' AND exit_reason IS DISTINCT FROM 'Término do Contrato de Estágio'),
grid AS (
  SELECT section, ym, strptime(ym || '-01', '%Y-%m-%d') AS ms
  FROM (SELECT section FROM absence_events UNION SELECT section FROM employment_spells), (SELECT DISTINCT ym FROM hours)
),
m AS (
  SELECT g.section, ym, count(*) FILTER (WHERE h >= ms AND h < ms + INTERVAL 1 MONTH) AS hires,
         count(*) FILTER (WHERE x >= ms AND x < ms + INTERVAL 1 MONTH) AS exits,
         count(*) FILTER (WHERE h <= ms + INTERVAL 1 MONTH AND (x IS NULL OR x >= ms + INTERVAL 1 MONTH)) AS active
  FROM grid g LEFT JOIN c ON c.section IS NOT DISTINCT FROM g.section GROUP BY g.section, ym
)
SELECT m.section, m.ym AS year_month, coalesce(a, 0) AS absent_hours, coalesce(b, 0) AS base_hours,
       CASE WHEN coalesce(b, 0) <> 0 THEN a / b * 100 ELSE 0.0 END AS absence_pct, hires, exits, active,
       CASE WHEN active > 0 THEN (hires + exits) / 2.0 / active * 100 ELSE 0.0 END AS turnover_pct
FROM m LEFT JOIN hours h ON h.section = m.section AND h.ym = m.ym
