-- The versions that one merge after every load opens.
WITH opening AS (
  FROM ${applicant_candidates_per_load}
  QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY applicant_id ORDER BY run)
)
SELECT
  applicant_id, (row_number() OVER history)::INTEGER AS version_no,
  first_name, last_name, date_of_birth, email, phone, state, postcode, created_date,
  updated_date AS valid_from, lead(updated_date) OVER history AS valid_to,
  valid_to IS NULL AS is_current, run AS opened_at
FROM opening
WINDOW history AS (PARTITION BY applicant_id ORDER BY run)
