-- Each applicant's newest row.
FROM ${stage_applicants}
QUALIFY row_number() OVER (
  PARTITION BY applicant_id
  ORDER BY updated_date DESC, load_ts DESC, first_name, last_name, date_of_birth, email, phone,
           state, postcode, created_date, source_file
) = 1
