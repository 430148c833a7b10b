-- The scores behind each course's offers.
SELECT
  course.course_code, application_year, atar_cutoff,
  count(*) AS offers, count(best_score) AS scored_offers, min(best_score) AS lowest,
  list(best_score ORDER BY best_score)[(count(best_score) + 1) // 2] AS median,
  max(best_score) AS highest
FROM stored_preferences
JOIN stored_courses AS course USING (course_sk)
LEFT JOIN ${best_scores} USING (applicant_id)
WHERE offer_status = 'Offered' AND application_year IS NOT NULL
GROUP BY ALL
