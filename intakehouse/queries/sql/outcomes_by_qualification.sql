-- The mart by qualification type and score band.
SELECT
  qualification_type, (floor(atar_score / 10) * 10)::INTEGER AS score_band,
  count(*) AS applicants, count(course_code) AS placed, count(DISTINCT course_code) AS courses,
  count(course_code) / count(*) AS placed_share
FROM ${accepted_offers}
GROUP BY ALL
