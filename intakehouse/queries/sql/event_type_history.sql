-- The changes in each user's last event type of the day.
WITH daily AS (
  SELECT user_id, ts::DATE AS valid_from, event_type
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id, ts::DATE ORDER BY ts DESC, event_id DESC, event_type
  ) = 1
),
opening AS (
  FROM daily
  WINDOW history AS (PARTITION BY user_id ORDER BY valid_from)
  QUALIFY row_number() OVER history = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER history
)
SELECT
  user_id, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
  event_type, valid_to IS NULL AS is_current
FROM opening
