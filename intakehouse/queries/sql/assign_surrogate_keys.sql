-- Stored keys, and the next ones for new ids in their order.
SELECT qualification_id, qualification_sk, false AS is_new FROM stored_qualifications
UNION ALL
SELECT
  qualification_id,
  (SELECT coalesce(max(qualification_sk), 0) FROM stored_qualifications)
    + row_number() OVER (ORDER BY qualification_id),
  true
FROM (
  SELECT qualification_id FROM ${stage_qualifications}
  EXCEPT SELECT qualification_id FROM stored_qualifications
)
