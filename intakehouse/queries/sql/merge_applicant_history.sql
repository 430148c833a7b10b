-- The applicant dimension after a merge of the log.
WITH open AS (FROM stored_applicants WHERE is_current),
changes AS (
  FROM ${latest_applicants} AS sent
  WHERE NOT EXISTS (
      FROM open WHERE open.applicant_id = sent.applicant_id AND valid_from > updated_date
    )
    AND (applicant_id NOT IN (SELECT applicant_id FROM open) OR EXISTS (
      FROM open
      WHERE open.applicant_id = sent.applicant_id
        AND (open.first_name, open.last_name, open.date_of_birth, open.email, open.phone,
             open.state, open.postcode)
            IS DISTINCT FROM
            (sent.first_name, sent.last_name, sent.date_of_birth, sent.email, sent.phone,
             sent.state, sent.postcode)
    ))
)
SELECT
  held.* EXCLUDE (load_ts) REPLACE (
    coalesce(updated_date, valid_to) AS valid_to,
    is_current AND updated_date IS NULL AS is_current
  ),
  if(updated_date IS NULL, 'kept', 'closed') AS action
FROM stored_applicants AS held
LEFT JOIN (SELECT applicant_id AS id, updated_date, true AS closes FROM changes)
  ON id = applicant_id AND closes = is_current
UNION ALL
SELECT
  (SELECT coalesce(max(applicant_sk), 0) FROM stored_applicants)
    + row_number() OVER (ORDER BY applicant_id),
  * EXCLUDE (load_ts, source_file),
  NULL, true, 'opened'
FROM changes
