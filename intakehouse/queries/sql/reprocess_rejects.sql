-- Each rejected id's newest entry, staged again. The untrimmed id travels as the source file.
WITH entries AS (
  FROM stored_rejects
  WHERE qualification_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY qualification_id
    ORDER BY reject_ts DESC, applicant_id, qualification_type, institution_name, year_completed,
             gpa, atar_score, verified
  ) = 1
),
typed AS (
  WITH raw_qualifications AS (
    SELECT * REPLACE (
      CASE verified WHEN 'true' THEN 'Y' WHEN 'false' THEN 'N' END AS verified,
      qualification_id AS source_file
    ), reject_ts AS load_ts
    FROM entries
  )
  FROM ${stage_qualifications}
)
SELECT
  entries.qualification_id,
  typed.* EXCLUDE (qualification_id, load_ts, source_file),
  CASE
    WHEN typed.source_file IS NULL THEN 'unreadable'
    WHEN entries.qualification_id IN (SELECT qualification_id FROM ${upsert_qualifications})
      THEN 'superseded'
    WHEN typed.applicant_id IN (SELECT applicant_id FROM ${merged_current_applicants})
      THEN 'recovered'
    ELSE 'waiting'
  END AS outcome
FROM entries LEFT JOIN typed ON typed.source_file = entries.qualification_id
