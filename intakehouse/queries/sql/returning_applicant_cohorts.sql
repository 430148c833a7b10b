-- Each cohort's applicants and placements by year.
WITH facts AS (FROM stored_preferences WHERE application_year IS NOT NULL),
people AS (
  SELECT applicant_id, min(application_year) AS cohort_year,
         min(application_year) FILTER (response = 'Accepted') AS placed_in
  FROM facts
  GROUP BY ALL
),
years AS (
  SELECT cohort_year, application_year, count(DISTINCT applicant_id) AS applicants
  FROM facts JOIN people USING (applicant_id)
  GROUP BY ALL
)
SELECT
  cohort_year, application_year, applicants,
  count(*) FILTER (placed_in = application_year) AS first_placed,
  count(*) FILTER (placed_in <= application_year) AS placed_so_far,
  applicants / count(*) AS cohort_share
FROM years JOIN people USING (cohort_year)
GROUP BY cohort_year, application_year, applicants
