-- Each file's unreadable rows: those that have a key and still aren't staged.
WITH marks(entity, load_ts, source_file, kind) AS (
  SELECT 'applicants', load_ts, source_file, if(applicant_id IS NULL, 'dropped', 'keyed')
  FROM raw_applicants
  UNION ALL
  SELECT 'courses', load_ts, source_file, if(course_code IS NULL, 'dropped', 'keyed')
  FROM raw_courses
  UNION ALL
  SELECT 'qualifications', load_ts, source_file, if(qualification_id IS NULL, 'dropped', 'keyed')
  FROM raw_qualifications
  UNION ALL
  SELECT 'preferences', load_ts, source_file, if(preference_id IS NULL, 'dropped', 'keyed')
  FROM raw_preferences
  UNION ALL
  SELECT entity, load_ts, source_file, 'staged' FROM ${staged_rows}
),
files AS (
  SELECT
    entity, load_ts, source_file,
    count(*) FILTER (kind <> 'staged') AS row_count,
    count(*) FILTER (kind = 'dropped') AS dropped_rows,
    count(*) FILTER (kind = 'keyed') - count(*) FILTER (kind = 'staged') AS bad_rows
  FROM marks
  GROUP BY ALL
)
SELECT *, bad_rows = 0 AS file_ok,
       sum(bad_rows) OVER (PARTITION BY entity ORDER BY load_ts) = 0 AS load_ok
FROM files
