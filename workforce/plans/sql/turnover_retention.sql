-- Retention by hire year, as known on 30 June 2024: every anniversary tested spell by spell.
WITH s AS (
  SELECT status, exit_reason,
         CASE WHEN regexp_full_match(trim(hired_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(hired_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS h,
         CASE WHEN regexp_full_match(trim(exited_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(trim(exited_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS x
  FROM employment_spells
),
c AS (SELECT CAST(year(h) AS INTEGER) AS hire_year, h, x FROM s WHERE h IS NOT NULL AND status IS DISTINCT FROM 'I' AND exit_reason IS DISTINCT FROM 'Término do Contrato de Estágio'),
steps AS (SELECT hire_year, CAST(k AS INTEGER) AS years FROM (SELECT DISTINCT hire_year FROM c), range(1, 200) AS t(k) WHERE k <= 2023 - hire_year),
m AS (
  SELECT hire_year, years, count(*) AS hires, count(*) FILTER (WHERE x IS NULL OR x >= h + to_years(years)) AS remaining
  FROM steps JOIN c USING (hire_year) GROUP BY ALL
)
SELECT hire_year, years, hires, remaining, remaining / hires * 100 AS retention_pct FROM m
