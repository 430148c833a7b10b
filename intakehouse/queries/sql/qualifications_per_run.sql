-- Each qualification's candidate in the run after each delivery, and whether it is loaded there.
WITH arrivals AS (
  SELECT applicant_id, min(load_ts) AS arrived_at FROM ${stage_applicants} GROUP BY ALL
)
SELECT sent.*, run, coalesce(arrived_at <= run, false) AS is_loaded
FROM ${latest_qualifications_per_load} AS sent
JOIN (SELECT DISTINCT load_ts AS run FROM extract_records) ON load_ts <= run
LEFT JOIN arrivals USING (applicant_id)
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY qualification_id, run)
