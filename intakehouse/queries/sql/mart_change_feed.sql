-- The difference between the mart before and after an incremental refresh.
WITH new_applicants AS ${merge_applicant_history},
new_courses AS ${upsert_courses},
new_qualifications AS ${upsert_qualifications},
new_preferences AS (
  SELECT fact.*, course_sk
  FROM ${incremental_preference_fact} AS fact JOIN new_courses USING (course_code)
),
old_mart AS ${accepted_offers},
new_mart AS ${mart_of_new_tables}
SELECT 'removed' AS change, * FROM (FROM old_mart EXCEPT ALL FROM new_mart)
UNION ALL
SELECT 'added', * FROM (FROM new_mart EXCEPT ALL FROM old_mart)
