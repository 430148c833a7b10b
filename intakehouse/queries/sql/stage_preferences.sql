-- The readable preference rows, typed.
WITH cleaned AS (
  SELECT
    preference_id,
    trim(applicant_id, ' ') AS applicant_id,
    trim(course_code, ' ') AS course_code,
    trim(preference_order, ' ') AS preference_order,
    trim(application_year, ' ') AS application_year,
    nullif(trim(offer_status, ' '), '') AS offer_status,
    CASE WHEN upper(trim(offer_date, ' ')) NOT IN ('', 'NULL')
         THEN trim(offer_date, ' ') END AS offer_date,
    CASE WHEN upper(trim(response, ' ')) NOT IN ('', 'NULL')
         THEN trim(response, ' ') END AS response,
    CASE WHEN upper(trim(response_date, ' ')) NOT IN ('', 'NULL')
         THEN trim(response_date, ' ') END AS response_date,
    load_ts,
    source_file
  FROM raw_preferences
  WHERE raw_preferences.preference_id IS NOT NULL
)
SELECT * REPLACE (
  try_cast(applicant_id AS BIGINT) AS applicant_id,
  try_cast(preference_order AS INTEGER) AS preference_order,
  try_cast(application_year AS INTEGER) AS application_year,
  try_cast(offer_date AS DATE) AS offer_date,
  try_cast(response_date AS DATE) AS response_date
)
FROM cleaned
WHERE (applicant_id IS NULL OR regexp_full_match(applicant_id, '[+-]?[0-9]+')
       AND try_cast(applicant_id AS BIGINT) IS NOT NULL)
  AND (preference_order IS NULL OR regexp_full_match(preference_order, '[+-]?[0-9]+')
       AND try_cast(preference_order AS INTEGER) IS NOT NULL)
  AND (application_year IS NULL OR regexp_full_match(application_year, '[+-]?[0-9]+')
       AND try_cast(application_year AS INTEGER) IS NOT NULL)
  AND (offer_date IS NULL OR regexp_full_match(offer_date, '\d{4}-\d\d-\d\d')
       AND try_cast(offer_date AS DATE) >= DATE '0001-01-01')
  AND (response_date IS NULL OR regexp_full_match(response_date, '\d{4}-\d\d-\d\d')
       AND try_cast(response_date AS DATE) >= DATE '0001-01-01')
