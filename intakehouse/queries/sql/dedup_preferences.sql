-- One preference per applicant, course and year.
FROM ${stage_preferences}
QUALIFY row_number() OVER (
  PARTITION BY applicant_id, course_code, application_year
  ORDER BY preference_id, load_ts DESC, preference_order, offer_status, offer_date, response,
           response_date, source_file
) = 1
