-- The checks and table sizes after a single run over all extracts.
WITH raw_applicants AS ${landed_applicants},
raw_courses AS ${landed_courses},
raw_qualifications AS ${landed_qualifications},
raw_preferences AS ${landed_preferences},
stored_applicants AS (
  SELECT *, applicant_id AS applicant_sk, NULL::DATE AS valid_to, true AS is_current
  FROM ${latest_applicants}
),
stored_courses AS (SELECT *, course_code AS course_sk FROM ${latest_courses}),
stored_qualifications AS (
  FROM ${latest_qualifications} SEMI JOIN stored_applicants USING (applicant_id)
),
stored_preferences AS (
  SELECT sent.*, applicant_sk, course_sk
  FROM ${dedup_preferences} AS sent
  JOIN stored_applicants USING (applicant_id)
  JOIN stored_courses USING (course_code)
),
sizes AS (
  SELECT 'dim_applicant', count(*) FROM stored_applicants
  UNION ALL SELECT 'dim_course', count(*) FROM stored_courses
  UNION ALL SELECT 'dim_qualification', count(*) FROM stored_qualifications
  UNION ALL SELECT 'fact_preference', count(*) FROM stored_preferences
  UNION ALL SELECT 'accepted_offers', count(*) FROM ${accepted_offers}
  UNION ALL
  SELECT 'reject_qualifications', count(*)
  FROM ${latest_qualifications} ANTI JOIN stored_applicants USING (applicant_id)
)
SELECT 'check' AS kind, check_name AS name, violations AS amount, status FROM ${quality_report}
UNION ALL
SELECT 'export', *, 'WRITTEN' FROM sizes
