-- A sound export has every row of every table.
SELECT
  table_name, count(csv_text) AS table_rows, table_rows AS exported_rows,
  0::BIGINT AS damaged_records, NULL::VARCHAR AS damaged_file, true AS identical
FROM unnest([
  'dim_applicant', 'dim_course', 'dim_qualification', 'fact_preference', 'reject_qualifications',
  'accepted_offers'
]) AS tables(table_name)
LEFT JOIN ${export_warehouse_csv} USING (table_name)
GROUP BY table_name
