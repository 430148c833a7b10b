-- The rows of each table after each run, from the run in which each row first appears.
WITH raw_applicants AS ${landed_applicants},
raw_courses AS ${landed_courses},
raw_qualifications AS ${landed_qualifications},
raw_preferences AS ${landed_preferences},
people AS (SELECT applicant_id, min(load_ts) AS since FROM ${stage_applicants} GROUP BY ALL),
courses AS (SELECT course_code, min(load_ts) AS since FROM ${stage_courses} GROUP BY ALL),
appearances(table_name, since) AS (
  SELECT 'raw_applicants', load_ts FROM raw_applicants
  UNION ALL SELECT 'raw_courses', load_ts FROM raw_courses
  UNION ALL SELECT 'raw_qualifications', load_ts FROM raw_qualifications
  UNION ALL SELECT 'raw_preferences', load_ts FROM raw_preferences
  UNION ALL SELECT 'dim_applicant', opened_at FROM ${replay_applicant_history}
  UNION ALL SELECT 'dim_course', since FROM courses
  UNION ALL SELECT 'accepted_offers', since FROM people
  UNION ALL
  SELECT if(is_loaded, 'dim_qualification', 'reject_qualifications'), min(run)
  FROM ${qualifications_per_run}
  GROUP BY qualification_id, is_loaded
  UNION ALL
  SELECT 'fact_preference', min(greatest(load_ts, people.since, courses.since))
  FROM ${stage_preferences} JOIN people USING (applicant_id) JOIN courses USING (course_code)
  GROUP BY applicant_id, course_code, application_year
),
entries AS (
  SELECT DISTINCT load_ts, unnest([
    'raw_applicants', 'raw_courses', 'raw_qualifications', 'raw_preferences', 'dim_applicant',
    'dim_course', 'dim_qualification', 'reject_qualifications', 'fact_preference', 'accepted_offers'
  ]) AS table_name
  FROM extract_records
)
SELECT load_ts, table_name, count(*) FILTER (since <= load_ts) AS row_count
FROM entries LEFT JOIN appearances USING (table_name)
GROUP BY ALL
