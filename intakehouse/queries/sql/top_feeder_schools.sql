-- The ten schools with the most members of each institution's intake.
WITH intake AS (
  SELECT institution_code, applicant_id, count(*) OVER (PARTITION BY institution_code) AS size
  FROM stored_preferences JOIN stored_courses USING (course_sk)
  WHERE response = 'Accepted' AND institution_code IS NOT NULL
  GROUP BY institution_code, applicant_id
),
schools AS (
  SELECT DISTINCT applicant_id, institution_name AS school
  FROM stored_qualifications
  WHERE school IS NOT NULL
)
SELECT
  institution_code,
  row_number() OVER (PARTITION BY institution_code ORDER BY count(*) DESC, school)::INTEGER
    AS rank_no,
  school, count(*) AS applicants, count(*) / size AS intake_share
FROM intake JOIN schools USING (applicant_id)
GROUP BY institution_code, school, size
QUALIFY rank_no <= 10
