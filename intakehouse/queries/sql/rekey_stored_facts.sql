-- Each fact's stored and current keys.
SELECT
  preference_id,
  fact.applicant_sk AS old_applicant_sk, person.applicant_sk,
  fact.course_sk AS old_course_sk, course.course_sk,
  CASE WHEN person.applicant_sk IS NULL OR course.course_sk IS NULL THEN 'dropped'
       WHEN person.applicant_sk = old_applicant_sk AND course.course_sk = old_course_sk THEN 'kept'
       ELSE 'rekeyed' END AS action
FROM stored_preferences AS fact
LEFT JOIN ${current_applicants} AS person USING (applicant_id)
LEFT JOIN stored_courses AS course USING (course_code)
