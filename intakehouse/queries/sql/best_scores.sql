-- The highest score of each applicant who has one.
SELECT applicant_id, max(atar_score) AS best_score
FROM stored_qualifications
GROUP BY ALL
HAVING best_score IS NOT NULL
