-- Reportable months per year given the as-of date 2024-06-30.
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
)
SELECT year, CAST(m AS INTEGER) AS month
FROM years, range(1, 13) AS t(m)
WHERE year < 2024 OR m <= 6
