-- Each source column's share of missing values per load, against all earlier loads.
WITH cells AS (
  SELECT 'raw_applicants' AS table_name, * FROM raw_applicants
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load_ts, source_file))))
  UNION ALL
  SELECT 'raw_courses', * FROM raw_courses
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load_ts, source_file))))
  UNION ALL
  SELECT 'raw_qualifications', * FROM raw_qualifications
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load_ts, source_file))))
  UNION ALL
  SELECT 'raw_preferences', * FROM raw_preferences
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load_ts, source_file))))
),
loads AS (
  SELECT
    table_name, column_name, load_ts, count(*) AS row_count,
    count(*) FILTER (upper(trim(coalesce(text, ''), ' ')) IN ('', 'NULL', 'NIL', 'N/A')) AS missing
  FROM cells
  GROUP BY ALL
),
shares AS (
  SELECT
    * EXCLUDE (missing),
    missing / row_count AS missing_share,
    sum(missing) OVER earlier / sum(row_count) OVER earlier AS earlier_share,
    sum(missing) OVER so_far / sum(row_count) OVER so_far AS pooled,
    sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / sum(row_count) OVER earlier)) AS error
  FROM loads
  WINDOW
    so_far AS (PARTITION BY table_name, column_name ORDER BY load_ts),
    earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
  * EXCLUDE (pooled, error),
  (abs(missing_share - earlier_share) > greatest(0.05, 4 * error)) IS TRUE AS drifted
FROM shares
