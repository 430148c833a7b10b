-- The raw rows lost at each stage on the way to the fact.
WITH keyed AS (
  SELECT preference_id, load_ts, source_file FROM raw_preferences WHERE preference_id IS NOT NULL
),
staged AS (SELECT preference_id, load_ts, source_file FROM ${stage_preferences}),
winners AS ${dedup_preferences},
people AS ${merged_current_applicants}
SELECT preference_id, 'null_id' AS reason, load_ts, source_file
FROM raw_preferences WHERE preference_id IS NULL
UNION ALL
SELECT preference_id, 'unreadable', load_ts, source_file FROM (FROM keyed EXCEPT ALL FROM staged)
UNION ALL
SELECT preference_id, 'duplicate', load_ts, source_file
FROM (FROM staged EXCEPT ALL SELECT preference_id, load_ts, source_file FROM winners)
UNION ALL
SELECT preference_id, 'unknown_applicant', load_ts, source_file
FROM winners ANTI JOIN people USING (applicant_id)
UNION ALL
SELECT preference_id, 'unknown_course', load_ts, source_file
FROM winners SEMI JOIN people USING (applicant_id) ANTI JOIN ${upsert_courses} USING (course_code)
