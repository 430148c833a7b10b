-- Distinct offers per course and week.
SELECT date_trunc('week', offer_date)::DATE AS week_start, course_code, count(*) AS offers
FROM (
  SELECT DISTINCT applicant_id, course_code, offer_date
  FROM ${stage_preferences}
  WHERE offer_status = 'Offered'
)
WHERE applicant_id IS NOT NULL AND course_code IS NOT NULL AND offer_date IS NOT NULL
GROUP BY ALL
