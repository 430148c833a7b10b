-- The winners among stored facts and newer log rows, where applicant and course are known.
WITH pool AS (
  SELECT * EXCLUDE (applicant_sk, course_sk), NULL AS source_file, 'stored' AS origin
  FROM stored_preferences
  UNION ALL
  SELECT *, 'log' FROM ${stage_preferences}
  WHERE load_ts > ALL (SELECT load_ts FROM stored_preferences)
)
SELECT * EXCLUDE (load_ts, source_file)
FROM pool
SEMI JOIN ${merged_current_applicants} USING (applicant_id)
SEMI JOIN ${upsert_courses} USING (course_code)
QUALIFY row_number() OVER (
  PARTITION BY applicant_id, course_code, application_year
  ORDER BY preference_id, load_ts DESC, preference_order, offer_status, offer_date, response,
           response_date, source_file
) = 1
