-- Lines failing a check, with the first failing reason.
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
r AS (
  SELECT source_file, sheet_row,
         CASE WHEN work_date IS NULL THEN 'bad_date'
              WHEN badge IS NULL OR name IS NULL OR section IS NULL THEN 'missing_key'
              WHEN raw_absent_hours IS NOT NULL AND absent_hours IS NULL THEN 'bad_absent_hours'
              WHEN raw_base_hours IS NOT NULL AND base_hours IS NULL THEN 'bad_base_hours' END AS reason,
         raw_work_date, raw_absent_hours, raw_base_hours
  FROM parsed
)
SELECT * FROM r WHERE reason IS NOT NULL
