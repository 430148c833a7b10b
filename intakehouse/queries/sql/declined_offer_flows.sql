-- Declines by origin and destination.
WITH facts AS (
  FROM stored_preferences JOIN stored_courses USING (course_sk) WHERE application_year IS NOT NULL
),
destinations AS (
  FROM facts
  WHERE response = 'Accepted'
  QUALIFY row_number() OVER (
    PARTITION BY applicant_id, application_year ORDER BY preference_order, preference_id
  ) = 1
)
SELECT
  application_year, facts.institution_code AS from_institution,
  destinations.institution_code AS to_institution, destinations.response IS NOT NULL AS placed,
  count(*) AS declines, count(DISTINCT applicant_id) AS applicants
FROM facts LEFT JOIN destinations USING (applicant_id, application_year)
WHERE facts.response = 'Declined'
GROUP BY ALL
