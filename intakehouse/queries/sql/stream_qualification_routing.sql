-- Each qualification's newest row, and whether and when its applicant arrived.
SELECT
  sent.* EXCLUDE (load_ts, source_file),
  if(arrived_at IS NULL, 'orphan', 'loaded') AS status,
  arrived_at > load_ts AS parent_late
FROM ${latest_qualifications} AS sent
LEFT JOIN (
  SELECT applicant_id, min(load_ts) AS arrived_at FROM ${stage_applicants} GROUP BY ALL
) USING (applicant_id)
