-- The reject table with the log's new orphans.
SELECT * EXCLUDE (reject_ts), false AS is_new FROM stored_rejects
UNION ALL
SELECT COLUMNS(* EXCLUDE (load_ts, source_file))::VARCHAR, 'orphan_applicant_id', source_file, true
FROM ${latest_qualifications}
ANTI JOIN ${merged_current_applicants} USING (applicant_id)
ANTI JOIN stored_rejects USING (qualification_id)
