-- The winning preferences of known applicants and courses, with their keys.
SELECT sent.* EXCLUDE (load_ts, source_file), applicant_sk, course_sk, version_from
FROM ${dedup_preferences} AS sent
JOIN ${merged_current_applicants} USING (applicant_id)
JOIN ${upsert_courses} USING (course_code)
