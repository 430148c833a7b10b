-- The rows of each table that belong to applicants who last applied before 2022, and the rest.
WITH lapsed AS (
  SELECT applicant_id AS person
  FROM (
    SELECT applicant_id, application_year FROM stored_preferences
    UNION ALL SELECT applicant_id, application_year FROM ${stage_preferences}
  )
  GROUP BY applicant_id
  HAVING max(application_year) < 2022
),
named(table_name, id) AS (
  SELECT 'raw_applicants', applicant_id FROM raw_applicants
  UNION ALL SELECT 'raw_qualifications', applicant_id FROM raw_qualifications
  UNION ALL SELECT 'raw_preferences', applicant_id FROM raw_preferences
  UNION ALL SELECT 'stored_applicants', applicant_id::VARCHAR FROM stored_applicants
  UNION ALL SELECT 'stored_qualifications', applicant_id::VARCHAR FROM stored_qualifications
  UNION ALL SELECT 'stored_preferences', applicant_id::VARCHAR FROM stored_preferences
  UNION ALL SELECT 'stored_rejects', applicant_id FROM stored_rejects
)
SELECT
  table_name,
  count(person) AS rows_removed,
  count(DISTINCT person) AS applicants_removed,
  count(named.table_name) - count(person) AS rows_kept
FROM unnest([
  'raw_applicants', 'raw_qualifications', 'raw_preferences', 'stored_applicants',
  'stored_qualifications', 'stored_preferences', 'stored_rejects'
]) AS tables(table_name)
LEFT JOIN named USING (table_name)
LEFT JOIN lapsed
  ON person = if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(id AS BIGINT), NULL)
GROUP BY table_name
