-- The raw log of applicants that landing all extracts gives.
FROM (
  SELECT COLUMNS('^field_[0-9]+$'), load_ts, source_file
  FROM ${land_extracts}
  WHERE entity = 'applicants'
) AS landed(
  applicant_id, first_name, last_name, date_of_birth, email, phone, state, postcode,
  created_date, updated_date, load_ts, source_file
)
