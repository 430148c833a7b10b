-- Each applicant's winning row so far, after each load that sent a row of theirs.
WITH staged AS ${stage_applicants}
SELECT
  staged.*, run, (first_name, last_name, date_of_birth, email, phone, state, postcode) AS tracked
FROM staged JOIN (SELECT DISTINCT applicant_id, load_ts AS run FROM staged) USING (applicant_id)
WHERE load_ts <= run
QUALIFY row_number() OVER (
  PARTITION BY applicant_id, run
  ORDER BY updated_date DESC, load_ts DESC, first_name, last_name, date_of_birth, email, phone,
           state, postcode, created_date, source_file
) = 1
