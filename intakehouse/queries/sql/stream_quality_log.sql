-- Five checks of each load of preferences.
WITH landed AS (
  SELECT load_ts, count(*) AS rows_seen, count(preference_id) AS keyed
  FROM raw_preferences
  GROUP BY ALL
),
counts AS (
  SELECT
    load_ts, rows_seen,
    rows_seen - keyed AS null_id,
    keyed - count(preference_id) AS unreadable,
    count(*) FILTER (response = 'Accepted' AND offer_status <> 'Offered') AS accepted_offered,
    count(preference_id) FILTER (known IS NULL) AS unknown_course,
    count(*) FILTER (response_date < offer_date) AS response_before_offer
  FROM landed
  LEFT JOIN ${stage_preferences} USING (load_ts)
  LEFT JOIN (SELECT DISTINCT course_code, true AS known FROM stored_courses) USING (course_code)
  GROUP BY load_ts, rows_seen, keyed
)
SELECT load_ts, check_name, rows_seen, violations, violations / rows_seen AS violation_share
FROM (
  UNPIVOT counts ON COLUMNS(* EXCLUDE (load_ts, rows_seen)) INTO NAME check_name VALUE violations
)
