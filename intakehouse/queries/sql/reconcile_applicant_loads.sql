-- Each load's rows by fate. A load's pick is late if the winner so far stems from an earlier load.
WITH marks(load_ts, kind) AS (
  SELECT load_ts, if(applicant_id IS NULL, 'dropped', 'keyed') FROM raw_applicants
  UNION ALL
  SELECT load_ts, 'staged' FROM ${stage_applicants}
  UNION ALL
  SELECT run, CASE
    WHEN row_number() OVER history = 1 THEN 'first_seen'
    WHEN load_ts < run THEN 'late'
    WHEN tracked IS DISTINCT FROM lag(tracked) OVER history THEN 'changed'
    ELSE 'unchanged' END
  FROM ${applicant_candidates_per_load}
  WINDOW history AS (PARTITION BY applicant_id ORDER BY run)
)
SELECT
  load_ts, dropped + keyed AS landed, dropped, keyed - staged AS set_aside,
  staged - late - first_seen - changed - unchanged AS superseded,
  late, first_seen, changed, unchanged
FROM (
  PIVOT marks
  ON kind IN ('dropped', 'keyed', 'staged', 'late', 'first_seen', 'changed', 'unchanged')
  USING count(*) GROUP BY load_ts
)
