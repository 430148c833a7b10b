-- The winners among stored facts and all log rows, each with the arrival of its file.
WITH files AS (
  SELECT DISTINCT source_file, load_ts, coalesce(announced, load_ts) AS arrived_ts
  FROM raw_preferences
  LEFT JOIN (SELECT source_file, min(arrived_ts) AS announced FROM preference_arrivals GROUP BY ALL)
    USING (source_file)
),
verdicts AS (
  SELECT *, if(EXISTS (
    FROM files AS newer WHERE newer.load_ts > own.load_ts AND newer.arrived_ts < own.arrived_ts
  ), 'late', 'on_time') AS origin
  FROM files AS own
),
pool AS (
  SELECT
    * EXCLUDE (applicant_sk, course_sk), NULL AS source_file, 'stored' AS origin, NULL AS arrived_ts
  FROM stored_preferences
  UNION ALL
  SELECT sent.*, origin, arrived_ts
  FROM ${stage_preferences} AS sent
  JOIN verdicts
    ON sent.load_ts = verdicts.load_ts
    AND sent.source_file IS NOT DISTINCT FROM verdicts.source_file
)
SELECT * EXCLUDE (load_ts)
FROM pool
SEMI JOIN ${merged_current_applicants} USING (applicant_id)
SEMI JOIN ${upsert_courses} USING (course_code)
QUALIFY row_number() OVER (
  PARTITION BY applicant_id, course_code, application_year
  ORDER BY preference_id, load_ts DESC, preference_order, offer_status, offer_date, response,
           response_date, source_file, origin = 'stored'
) = 1
