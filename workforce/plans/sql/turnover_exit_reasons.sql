-- Exits per year and exit reason over spells kept by the turnover exclusions.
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
)
SELECT CAST(year(x) AS INTEGER) AS year, exit_reason, count(*) AS exits
FROM c WHERE x IS NOT NULL
GROUP BY 1, 2
