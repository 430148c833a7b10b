-- The raw log of preferences that landing all extracts gives.
FROM (
  SELECT COLUMNS('^field_[1-9]$'), load_ts, source_file
  FROM ${land_extracts}
  WHERE entity = 'preferences'
) AS landed(
  preference_id, applicant_id, course_code, preference_order, application_year, offer_status,
  offer_date, response, response_date, load_ts, source_file
)
