-- Each course's newest row.
FROM ${stage_courses}
QUALIFY row_number() OVER (
  PARTITION BY course_code
  ORDER BY load_ts DESC, course_name, institution_code, institution_name, campus, study_mode,
           duration_years, atar_cutoff, csp_available, is_active, source_file
) = 1
