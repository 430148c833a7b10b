-- The readable applicant rows, typed.
WITH cleaned AS (
  SELECT
    nullif(trim(applicant_id, ' '), '') AS applicant_id,
    nullif(trim(first_name, ' '), '') AS first_name,
    nullif(trim(last_name, ' '), '') AS last_name,
    nullif(trim(date_of_birth, ' '), '') AS date_of_birth,
    lower(nullif(trim(email, ' '), '')) AS email,
    nullif(trim(phone, ' '), '') AS phone,
    upper(nullif(trim(state, ' '), '')) AS state,
    nullif(trim(postcode, ' '), '') AS postcode,
    nullif(trim(created_date, ' '), '') AS created_date,
    nullif(trim(updated_date, ' '), '') AS updated_date,
    load_ts,
    source_file
  FROM raw_applicants
  WHERE raw_applicants.applicant_id IS NOT NULL
)
SELECT * REPLACE (
  try_cast(applicant_id AS BIGINT) AS applicant_id,
  try_cast(date_of_birth AS DATE) AS date_of_birth,
  try_cast(created_date AS DATE) AS created_date,
  try_cast(updated_date AS DATE) AS updated_date
)
FROM cleaned
WHERE applicant_id IS NOT NULL
  AND updated_date IS NOT NULL
  AND (applicant_id IS NULL OR regexp_full_match(applicant_id, '[+-]?[0-9]+')
       AND try_cast(applicant_id AS BIGINT) IS NOT NULL)
  AND (date_of_birth IS NULL OR regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d')
       AND try_cast(date_of_birth AS DATE) >= DATE '0001-01-01')
  AND (created_date IS NULL OR regexp_full_match(created_date, '\d{4}-\d\d-\d\d')
       AND try_cast(created_date AS DATE) >= DATE '0001-01-01')
  AND (updated_date IS NULL OR regexp_full_match(updated_date, '\d{4}-\d\d-\d\d')
       AND try_cast(updated_date AS DATE) >= DATE '0001-01-01')
