-- Every archived record split into fields, with the verdict on its file.
WITH split AS (
  SELECT
    *,
    regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS fields,
    CASE entity WHEN 'applicants' THEN 10 WHEN 'courses' THEN 10
                WHEN 'qualifications' THEN 8 WHEN 'preferences' THEN 9 END AS width
  FROM extract_records
)
SELECT
  entity, source_file, load_ts, record_no,
  list_transform(fields, lambda field: CASE
    WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
    ELSE nullif(field, '') END) AS field,
  width IS NOT NULL AND bool_and(
    record_no = 1 OR (len(fields) = width AND array_to_string(fields, ',') = csv_text)
  ) OVER (PARTITION BY entity, source_file, load_ts) AS lands
FROM split
