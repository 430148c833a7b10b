-- The mart after one run per delivery. A qualification keeps the owner of its first upsert.
WITH raw_applicants AS ${landed_applicants},
raw_courses AS ${landed_courses},
raw_qualifications AS ${landed_qualifications},
raw_preferences AS ${landed_preferences},
new_applicants AS (FROM ${replay_applicant_history} WHERE is_current),
new_courses AS (SELECT *, course_code AS course_sk FROM ${latest_courses}),
new_qualifications AS (
  SELECT * REPLACE (arg_min(applicant_id, run) OVER upserts AS applicant_id)
  FROM ${qualifications_per_run}
  WHERE is_loaded
  WINDOW upserts AS (PARTITION BY qualification_id)
  QUALIFY run = max(run) OVER upserts
),
new_preferences AS (SELECT *, course_code AS course_sk FROM ${dedup_preferences})
SELECT mart.*, version_no::BIGINT AS versions, valid_from
FROM ${mart_of_new_tables} AS mart JOIN new_applicants USING (applicant_id)
