-- The version in force for every applicant at every month end, counted by state.
WITH month_ends AS (
  SELECT last_day(unnest(generate_series(
    date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH
  ))) AS month_end
  FROM stored_applicants
),
in_force AS (
  SELECT month_end, state
  FROM stored_applicants
  JOIN month_ends ON valid_from <= month_end AND coalesce(valid_to, DATE 'infinity') > month_end
  QUALIFY row_number() OVER (
    PARTITION BY applicant_id, month_end ORDER BY valid_from DESC, applicant_sk DESC
  ) = 1
)
SELECT month_end, state, count(*) AS applicants FROM in_force GROUP BY ALL
