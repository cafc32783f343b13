-- Per badge: distinct spells, rehires and distinct days employed (day by day).
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(hired_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(hired_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS h,
         CASE WHEN regexp_full_match(trim(exited_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(exited_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS x
  FROM employment_spells
),
c AS (
  SELECT * FROM s
  WHERE status IS DISTINCT FROM 'I' AND exit_reason IS DISTINCT FROM 'Término do Contrato de Estágio'
),
years AS (
  SELECT DISTINCT CAST(y AS INTEGER) AS year
  FROM (SELECT year(h) AS y FROM s UNION ALL SELECT year(x) FROM s) WHERE y IS NOT NULL
),
d AS (SELECT DISTINCT badge, name, section, status, exit_reason, hired_at, exited_at, loaded_at, h, x FROM s),
iv AS (
  SELECT badge, CAST(h AS DATE) AS a, coalesce(CAST(x AS DATE), DATE '2024-06-30') AS b
  FROM d
  WHERE h IS NOT NULL AND (x IS NULL OR x >= h)
),
days AS (
  SELECT badge, count(DISTINCT day) AS n
  FROM (SELECT badge, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS day FROM iv WHERE b >= a)
  GROUP BY badge
),
sp AS (SELECT badge, count(*) AS spells FROM d GROUP BY badge)
SELECT sp.badge, sp.spells, sp.spells - 1 AS rehires, CAST(coalesce(days.n, 0) AS BIGINT) AS days_employed
FROM sp LEFT JOIN days USING (badge)
