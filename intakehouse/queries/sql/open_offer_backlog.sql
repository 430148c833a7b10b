-- Offers issued and answered per day, and the running difference.
WITH offers AS (
  FROM stored_preferences JOIN stored_courses USING (course_sk)
  WHERE offer_status = 'Offered' AND offer_date IS NOT NULL
),
movements AS (
  SELECT institution_code, offer_date AS day, 1 AS step FROM offers
  UNION ALL
  SELECT institution_code, greatest(offer_date, response_date), -1 FROM offers
  WHERE response IN ('Accepted', 'Declined') AND response_date IS NOT NULL
)
SELECT
  institution_code, day,
  count(*) FILTER (step = 1) AS issued, count(*) FILTER (step = -1) AS answered,
  (sum(sum(step)) OVER (PARTITION BY institution_code ORDER BY day))::BIGINT AS open_offers
FROM movements
GROUP BY institution_code, day
