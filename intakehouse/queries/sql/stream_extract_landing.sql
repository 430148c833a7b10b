-- The manifest of landed and refused files.
SELECT
  entity, source_file, load_ts,
  count(*) FILTER (record_no <> 1) AS records,
  if(bool_and(lands), 'landed', 'refused') AS status,
  count(*) FILTER (record_no <> 1 AND lands) AS rows_landed
FROM ${extract_fields}
GROUP BY ALL
