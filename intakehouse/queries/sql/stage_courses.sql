-- The readable course rows, typed.
WITH cleaned AS (
  SELECT
    trim(course_code, ' ') AS course_code,
    trim(course_name, ' ') AS course_name,
    trim(institution_code, ' ') AS institution_code,
    trim(institution_name, ' ') AS institution_name,
    trim(campus, ' ') AS campus,
    array_to_string(list_transform(
      regexp_extract_all(trim(study_mode, ' '), '[\pL\p{Nd}]+|[^\pL\p{Nd}]+|^$'),
      lambda run: upper(run[1]) || lower(run[2:])), '') AS study_mode,
    nullif(trim(duration_years, ' '), '') AS duration_years,
    nullif(trim(atar_cutoff, ' '), '') AS atar_cutoff,
    CASE upper(trim(csp_available, ' '))
         WHEN 'Y' THEN true WHEN 'N' THEN false END AS csp_available,
    CASE trim(active_flag, ' ') WHEN '1' THEN true WHEN '0' THEN false END AS is_active,
    load_ts,
    source_file
  FROM raw_courses
  WHERE raw_courses.course_code IS NOT NULL
)
SELECT * REPLACE (
  try_cast(duration_years AS INTEGER) AS duration_years,
  try_cast(atar_cutoff AS DECIMAL(5, 2)) AS atar_cutoff
)
FROM cleaned
WHERE (duration_years IS NULL OR regexp_full_match(duration_years, '[+-]?[0-9]+')
       AND try_cast(duration_years AS INTEGER) IS NOT NULL)
  AND (atar_cutoff IS NULL OR regexp_full_match(atar_cutoff, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       AND try_cast(atar_cutoff AS DECIMAL(5, 2)) IS NOT NULL)
