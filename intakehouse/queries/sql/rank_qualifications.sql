-- Each applicant's qualifications by level, then recency.
SELECT
  qualification_id, applicant_id, qualification_type,
  coalesce(list_position(
    ['Bachelor', 'Diploma', 'Certificate IV', 'Certificate III', 'Year 12'], qualification_type
  ), 99) AS priority,
  row_number() OVER (
    PARTITION BY applicant_id ORDER BY priority, year_completed DESC NULLS FIRST, qualification_id
  )::INTEGER AS rank_no,
  max(atar_score) OVER (PARTITION BY applicant_id) AS best_score
FROM stored_qualifications
