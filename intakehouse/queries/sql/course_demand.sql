-- Counts for every course and year.
WITH grid AS (
  SELECT course_sk, course_code AS code, unnest((
    SELECT list_distinct(list(application_year)) FROM stored_preferences
  )) AS application_year
  FROM stored_courses
),
counts AS (
  SELECT
    code AS course_code, application_year,
    count(preference_id) AS preferences,
    count(DISTINCT applicant_id) AS applicants,
    count(*) FILTER (preference_order = 1) AS first_preferences,
    count(*) FILTER (offer_status = 'Offered') AS offers,
    count(*) FILTER (response = 'Accepted') AS acceptances
  FROM grid LEFT JOIN stored_preferences USING (course_sk, application_year)
  GROUP BY code, application_year
)
SELECT counts.*, counts.preferences - earlier.preferences AS yearly_change
FROM counts
LEFT JOIN counts AS earlier
  ON earlier.course_code = counts.course_code
  AND earlier.application_year = counts.application_year::BIGINT - 1
