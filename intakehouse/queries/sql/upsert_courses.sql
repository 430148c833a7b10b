-- The course dimension after an upsert of the log.
WITH sent AS ${latest_courses}
SELECT * EXCLUDE (load_ts), 'kept' AS action
FROM stored_courses ANTI JOIN sent USING (course_code)
UNION ALL
SELECT course_sk, sent.* EXCLUDE (load_ts, source_file), 'updated'
FROM sent JOIN stored_courses USING (course_code)
UNION ALL
SELECT
  (SELECT coalesce(max(course_sk), 0) FROM stored_courses)
    + row_number() OVER (ORDER BY course_code),
  * EXCLUDE (load_ts, source_file),
  'inserted'
FROM sent ANTI JOIN stored_courses USING (course_code)
