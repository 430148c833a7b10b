-- The staged rows of all four logs, each with its key and its values as text.
SELECT 'applicants' AS entity, applicant_id::VARCHAR AS source_key, load_ts, source_file,
       to_json(row(*COLUMNS(* EXCLUDE (load_ts, source_file)))) AS content
FROM ${stage_applicants}
UNION ALL
SELECT 'courses', course_code, load_ts, source_file,
       to_json(row(*COLUMNS(* EXCLUDE (load_ts, source_file))))
FROM ${stage_courses}
UNION ALL
SELECT 'qualifications', qualification_id, load_ts, source_file,
       to_json(row(*COLUMNS(* EXCLUDE (load_ts, source_file))))
FROM ${stage_qualifications}
UNION ALL
SELECT 'preferences', preference_id, load_ts, source_file,
       to_json(row(*COLUMNS(* EXCLUDE (load_ts, source_file))))
FROM ${stage_preferences}
