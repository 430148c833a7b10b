-- The mart over four new_ tables that the including statement defines.
WITH stored_applicants AS (FROM new_applicants),
stored_courses AS (FROM new_courses),
stored_qualifications AS (FROM new_qualifications),
stored_preferences AS (FROM new_preferences)
FROM ${accepted_offers}
