-- The distinct courses that each applicant names in each year, with their position.
SELECT applicant_id, application_year, course_code, min(preference_order) AS position
FROM stored_preferences
WHERE application_year IS NOT NULL
GROUP BY ALL
