-- The raw log of courses that landing all extracts gives.
FROM (
  SELECT COLUMNS('^field_[0-9]+$'), load_ts, source_file
  FROM ${land_extracts}
  WHERE entity = 'courses'
) AS landed(
  course_code, course_name, institution_code, institution_name, campus, study_mode,
  duration_years, atar_cutoff, csp_available, active_flag, load_ts, source_file
)
