-- The data records of all sound files.
SELECT
  entity, source_file, load_ts,
  field[1] AS field_1, field[2] AS field_2, field[3] AS field_3, field[4] AS field_4,
  field[5] AS field_5, field[6] AS field_6, field[7] AS field_7, field[8] AS field_8,
  field[9] AS field_9, field[10] AS field_10
FROM ${extract_fields}
WHERE lands AND record_no <> 1
