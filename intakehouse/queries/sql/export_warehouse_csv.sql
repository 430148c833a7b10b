-- Every row of the six exported tables as a CSV record.
WITH records(table_name, fields) AS (
  SELECT 'dim_applicant', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_applicants)
  UNION ALL
  SELECT 'dim_course', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_courses)
  UNION ALL
  SELECT 'dim_qualification', [*COLUMNS(*)]
  FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_qualifications)
  UNION ALL
  SELECT 'fact_preference', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_preferences)
  UNION ALL
  SELECT 'reject_qualifications', [*COLUMNS(*)]
  FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_rejects)
  UNION ALL
  SELECT 'accepted_offers', [*COLUMNS(*)]
  FROM (SELECT COLUMNS(*)::VARCHAR, '2023-06-30 03:15:00.25' AS load_ts FROM ${accepted_offers})
),
flags(table_name, places) AS (
  VALUES ('dim_applicant', [13]), ('dim_course', [10, 11]), ('dim_qualification', [9])
)
SELECT
  table_name,
  array_to_string(list_transform(fields, lambda field, place: CASE
    WHEN field IS NULL THEN ''
    WHEN list_contains(places, place) THEN field[1]
    WHEN regexp_matches(field, '^$|[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
    ELSE field END), ',') AS csv_text
FROM records LEFT JOIN flags USING (table_name)
