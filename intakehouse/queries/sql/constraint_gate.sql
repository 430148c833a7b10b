-- Constraint violations among the rows offered for each table.
WITH courses AS ${stage_courses},
qualifications AS ${stage_qualifications},
preferences AS ${stage_preferences},
repeats AS ${repeated_source_keys},
counts(table_name, constraint_name, violations) AS (
  SELECT 'dim_applicant', 'primary_key', count(*)
  FROM (SELECT 1 FROM ${merge_applicant_history} GROUP BY applicant_sk HAVING count(*) > 1)
  UNION ALL
  SELECT 'dim_course', 'unique_code', count(*) FROM repeats WHERE entity = 'courses'
  UNION ALL
  SELECT 'dim_qualification', 'unique_id', count(*) FROM repeats WHERE entity = 'qualifications'
  UNION ALL
  SELECT 'dim_qualification', 'applicant_not_null', count(*) - count(applicant_id)
  FROM qualifications
  UNION ALL
  SELECT 'fact_preference', 'primary_key', count(*) FROM repeats WHERE entity = 'preferences'
  UNION ALL
  SELECT 'fact_preference', 'applicant_not_null', count(*) - count(applicant_id) FROM preferences
  UNION ALL
  SELECT 'fact_preference', 'course_not_null', count(*) - count(course_code) FROM preferences
  UNION ALL
  SELECT 'fact_preference', 'applicant_exists', count(applicant_id)
  FROM preferences
  ANTI JOIN stored_applicants USING (applicant_id)
  ANTI JOIN ${stage_applicants} USING (applicant_id)
  UNION ALL
  SELECT 'fact_preference', 'course_exists', count(course_code)
  FROM preferences
  ANTI JOIN stored_courses USING (course_code)
  ANTI JOIN courses USING (course_code)
)
SELECT *, sum(violations) OVER (PARTITION BY table_name) = 0 AS write_allowed FROM counts
