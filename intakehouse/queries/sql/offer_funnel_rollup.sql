-- Distinct applicants at each step of the funnel, with subtotals.
SELECT
  (3 - bit_count(grouping(application_year, institution_code, state)))::INTEGER AS depth,
  application_year, institution_code, state,
  count(DISTINCT fact.applicant_id) AS applicants,
  count(DISTINCT fact.applicant_id) FILTER (offer_status = 'Offered') AS offered,
  count(DISTINCT fact.applicant_id) FILTER (offer_status = 'Offered' AND response = 'Accepted')
    AS accepted,
  accepted / nullif(offered, 0) AS take_up
FROM stored_preferences AS fact
JOIN stored_courses USING (course_sk)
JOIN stored_applicants USING (applicant_sk)
GROUP BY ROLLUP (application_year, institution_code, state)
HAVING count(*) > 0
