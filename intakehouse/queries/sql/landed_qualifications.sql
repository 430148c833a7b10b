-- The raw log of qualifications that landing all extracts gives.
FROM (
  SELECT COLUMNS('^field_[1-8]$'), load_ts, source_file
  FROM ${land_extracts}
  WHERE entity = 'qualifications'
) AS landed(
  qualification_id, applicant_id, qualification_type, institution_name, year_completed, gpa,
  atar_score, verified, load_ts, source_file
)
