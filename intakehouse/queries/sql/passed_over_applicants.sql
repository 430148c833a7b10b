-- Refusals at or above the cutoff, with the offers to lower scores.
WITH scored AS (FROM stored_preferences JOIN ${best_scores} USING (applicant_id))
SELECT
  preference_id, applicant_id, course_sk, application_year, best_score,
  (
    SELECT count(*) FROM scored AS offer
    WHERE offer.course_sk = refusal.course_sk AND offer.application_year = refusal.application_year
      AND offer.offer_status = 'Offered' AND offer.best_score < refusal.best_score
  ) AS lower_offers
FROM scored AS refusal JOIN stored_courses USING (course_sk)
WHERE offer_status = 'Not Offered' AND application_year IS NOT NULL
  AND is_active AND atar_cutoff <= best_score
