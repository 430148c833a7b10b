-- The logs' rows by file, once the files that they didn't hold have been added.
WITH held AS (
  SELECT 'applicants' AS entity, source_file, load_ts, applicant_id AS field_1 FROM raw_applicants
  UNION ALL SELECT 'courses', source_file, load_ts, course_code FROM raw_courses
  UNION ALL SELECT 'qualifications', source_file, load_ts, qualification_id FROM raw_qualifications
  UNION ALL SELECT 'preferences', source_file, load_ts, preference_id FROM raw_preferences
),
added AS (
  SELECT entity, source_file, load_ts, field_1
  FROM ${land_extracts} ANTI JOIN held USING (entity, source_file, load_ts)
)
SELECT
  entity, source_file, load_ts,
  count(*) AS row_count,
  count(*) FILTER (is_added) AS rows_added,
  count(*) FILTER (field_1 IS NULL) AS null_key_rows
FROM (SELECT *, false AS is_added FROM held UNION ALL SELECT *, true FROM added)
GROUP BY ALL
