-- The versions that the rows give in order of their change dates.
WITH daily AS (
  SELECT *, (first_name, last_name, date_of_birth, email, phone, state, postcode) AS tracked
  FROM ${stage_applicants}
  QUALIFY row_number() OVER (
    PARTITION BY applicant_id, updated_date
    ORDER BY load_ts DESC, first_name, last_name, date_of_birth, email, phone, state, postcode,
             created_date, source_file
  ) = 1
),
opening AS (
  FROM daily
  QUALIFY tracked IS DISTINCT FROM
          lag(tracked) OVER (PARTITION BY applicant_id ORDER BY updated_date)
)
SELECT
  applicant_id, (row_number() OVER history)::INTEGER AS version_no,
  first_name, last_name, date_of_birth, email, phone, state, postcode, created_date,
  updated_date AS valid_from, lead(updated_date) OVER history AS valid_to,
  valid_to IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY applicant_id ORDER BY updated_date)
