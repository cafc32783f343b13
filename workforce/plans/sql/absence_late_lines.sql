-- Lines loaded on or after the first day of the second month after their work month.
WITH once AS (
  SELECT * FROM absence_events
  QUALIFY row_number() OVER (PARTITION BY source_file, sheet_row) = 1
),
parsed AS (
  SELECT source_file, sheet_row, badge, name, code, section, event, loaded_at,
         CASE WHEN regexp_full_match(trim(work_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_strptime(trim(work_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS work_date,
         CASE WHEN regexp_full_match(trim(absent_hours), '-?\d+(\.\d+)?')
              THEN TRY_CAST(trim(absent_hours) AS DOUBLE) END AS absent_hours,
         CASE WHEN regexp_full_match(trim(base_hours), '-?\d+(\.\d+)?')
              THEN TRY_CAST(trim(base_hours) AS DOUBLE) END AS base_hours,
         work_date AS raw_work_date, absent_hours AS raw_absent_hours, base_hours AS raw_base_hours
  FROM once
),
kept AS (
  SELECT *, strftime(work_date, '%Y-%m') AS year_month
  FROM parsed
  WHERE badge IS NOT NULL AND name IS NOT NULL AND section IS NOT NULL AND work_date IS NOT NULL
),
late AS (
  SELECT strftime(work_date, '%Y-%m') AS year_month, source_file,
         date_diff('day', last_day(work_date), CAST(loaded_at AS DATE)) AS delay
  FROM parsed
  WHERE work_date IS NOT NULL
    AND CAST(loaded_at AS DATE) >= date_trunc('month', work_date) + INTERVAL 2 MONTH
)
SELECT year_month, source_file, count(*) AS lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM late GROUP BY year_month, source_file
