-- Applicants to each course and year, ranked by best score.
SELECT
  course_code, application_year, applicant_id, best_score,
  CASE WHEN best_score IS NOT NULL THEN rank() OVER (course ORDER BY best_score DESC) END
    AS merit_rank,
  count(best_score) OVER course AS ranked
FROM ${preference_lists} LEFT JOIN ${best_scores} USING (applicant_id)
WINDOW course AS (PARTITION BY course_code, application_year)
