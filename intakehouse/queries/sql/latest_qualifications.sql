-- Each qualification's newest row.
FROM ${latest_qualifications_per_load}
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY qualification_id)
