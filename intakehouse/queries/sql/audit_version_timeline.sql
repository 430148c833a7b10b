-- Each version's problems.
WITH versions AS (
  SELECT
    *,
    (first_name, last_name, date_of_birth, email, phone, state, postcode) AS tracked,
    lag(tracked) OVER history AS tracked_before,
    lead(valid_from) OVER history AS next_from,
    bool_or(is_current) OVER (PARTITION BY applicant_id) AS has_current
  FROM stored_applicants
  WINDOW history AS (PARTITION BY applicant_id ORDER BY valid_from, applicant_sk)
)
FROM (
  SELECT applicant_sk, unnest([
    CASE WHEN valid_to < valid_from THEN 'reversed' END,
    CASE WHEN valid_to = valid_from THEN 'zero_length' END,
    CASE WHEN valid_to < next_from THEN 'gap' END,
    CASE WHEN coalesce(valid_to, DATE 'infinity') > next_from THEN 'overlap' END,
    CASE WHEN tracked IS NOT DISTINCT FROM tracked_before THEN 'no_change' END,
    CASE WHEN next_from IS NULL AND NOT has_current THEN 'no_current' END
  ]) AS problem, applicant_id
  FROM versions
)
WHERE problem IS NOT NULL
