-- The mart.
WITH taken AS (
  SELECT applicant_id, fact.course_code, course_name, institution_name
  FROM stored_preferences AS fact JOIN stored_courses USING (course_sk)
  WHERE response = 'Accepted'
  QUALIFY row_number() OVER (
    PARTITION BY applicant_id ORDER BY preference_order, preference_id, fact.course_code
  ) = 1
)
SELECT
  applicant_id, first_name || ' ' || last_name AS full_name, state,
  course_code, course_name, institution_name, qualification_type, best_score AS atar_score
FROM stored_applicants
LEFT JOIN taken USING (applicant_id)
LEFT JOIN (FROM ${rank_qualifications} WHERE rank_no = 1) USING (applicant_id)
WHERE is_current
