-- Offers for active courses whose cutoff is above the applicant's best score.
SELECT
  preference_id, applicant_id, fact.course_code, application_year, best_score, atar_cutoff,
  atar_cutoff - best_score AS shortfall,
  EXISTS (
    FROM stored_qualifications AS held
    WHERE held.applicant_id = fact.applicant_id AND atar_score = best_score AND verified
  ) AS score_verified
FROM stored_preferences AS fact
JOIN stored_courses USING (course_sk)
JOIN ${best_scores} USING (applicant_id)
WHERE offer_status = 'Offered' AND is_active AND atar_cutoff > best_score
