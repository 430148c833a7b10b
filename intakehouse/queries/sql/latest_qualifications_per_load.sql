-- Each qualification's winning row in each load that sent it.
FROM ${stage_qualifications}
QUALIFY row_number() OVER (
  PARTITION BY qualification_id, load_ts
  ORDER BY applicant_id, qualification_type, institution_name, year_completed, gpa, atar_score,
           verified, source_file
) = 1
