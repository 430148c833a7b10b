-- The mart over the raw logs alone.
WITH new_applicants AS (SELECT *, true AS is_current FROM ${latest_applicants}),
new_courses AS (SELECT *, course_code AS course_sk FROM ${latest_courses}),
new_qualifications AS ${latest_qualifications},
new_preferences AS (SELECT *, course_code AS course_sk FROM ${dedup_preferences})
FROM ${mart_of_new_tables}
