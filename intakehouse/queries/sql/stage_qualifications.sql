-- The readable qualification rows, typed.
WITH cleaned AS (
  SELECT
    trim(qualification_id, ' ') AS qualification_id,
    nullif(trim(applicant_id, ' '), '') AS applicant_id,
    nullif(trim(qualification_type, ' '), '') AS qualification_type,
    nullif(trim(institution_name, ' '), '') AS institution_name,
    nullif(trim(year_completed, ' '), '') AS year_completed,
    CASE WHEN upper(trim(gpa, ' ')) NOT IN ('', 'NULL', 'NIL', 'N/A')
         THEN trim(gpa, ' ') END AS gpa,
    CASE WHEN upper(trim(atar_score, ' ')) NOT IN ('', 'NULL', 'NIL', 'N/A')
         THEN trim(atar_score, ' ') END AS atar_score,
    CASE upper(trim(verified, ' ')) WHEN 'Y' THEN true WHEN 'N' THEN false END AS verified,
    load_ts,
    source_file
  FROM raw_qualifications
  WHERE raw_qualifications.qualification_id IS NOT NULL
)
SELECT * REPLACE (
  try_cast(applicant_id AS BIGINT) AS applicant_id,
  try_cast(year_completed AS INTEGER) AS year_completed,
  try_cast(gpa AS DECIMAL(4, 2)) AS gpa,
  try_cast(atar_score AS DECIMAL(5, 2)) AS atar_score
)
FROM cleaned
WHERE (applicant_id IS NULL OR regexp_full_match(applicant_id, '[+-]?[0-9]+')
       AND try_cast(applicant_id AS BIGINT) IS NOT NULL)
  AND (year_completed IS NULL OR regexp_full_match(year_completed, '[+-]?[0-9]+')
       AND try_cast(year_completed AS INTEGER) IS NOT NULL)
  AND (gpa IS NULL OR regexp_full_match(gpa, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       AND try_cast(gpa AS DECIMAL(4, 2)) IS NOT NULL)
  AND (atar_score IS NULL OR regexp_full_match(atar_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       AND try_cast(atar_score AS DECIMAL(5, 2)) IS NOT NULL)
