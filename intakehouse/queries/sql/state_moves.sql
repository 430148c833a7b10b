-- Changes of state between neighbouring versions.
SELECT
  year(valid_from)::INTEGER AS move_year, from_state, state AS to_state, count(*) AS moves,
  count(DISTINCT applicant_id) AS applicants, avg(valid_from - earlier_from) AS mean_days
FROM (
  SELECT *, lag(state) OVER history AS from_state, lag(valid_from) OVER history AS earlier_from
  FROM stored_applicants
  WINDOW history AS (PARTITION BY applicant_id ORDER BY valid_from, applicant_sk)
)
WHERE state <> from_state
GROUP BY ALL
