-- Every version ending where the next one starts.
SELECT
  * EXCLUDE (load_ts, next_from) REPLACE (next_from AS valid_to, next_from IS NULL AS is_current),
  if(valid_to IS DISTINCT FROM next_from OR is_current <> (next_from IS NULL), 'mended', 'kept')
    AS action
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY applicant_id ORDER BY valid_from, applicant_sk)
    AS next_from
  FROM stored_applicants
)
