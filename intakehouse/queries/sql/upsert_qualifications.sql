-- The qualification dimension after an upsert of the log's rows that have an applicant.
WITH sent AS (
  SELECT * EXCLUDE (load_ts, source_file)
  FROM ${latest_qualifications} SEMI JOIN ${merged_current_applicants} USING (applicant_id)
)
SELECT * EXCLUDE (load_ts), 'kept' AS action
FROM stored_qualifications ANTI JOIN sent USING (qualification_id)
UNION ALL
SELECT qualification_sk, sent.* REPLACE (held.applicant_id AS applicant_id), 'updated'
FROM sent JOIN stored_qualifications AS held USING (qualification_id)
UNION ALL
SELECT
  (SELECT coalesce(max(qualification_sk), 0) FROM stored_qualifications)
    + row_number() OVER (ORDER BY qualification_id),
  *,
  'inserted'
FROM sent ANTI JOIN stored_qualifications USING (qualification_id)
