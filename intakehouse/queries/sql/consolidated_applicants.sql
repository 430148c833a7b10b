-- Chains of near duplicates are one person, who has the newest known value of each detail.
WITH RECURSIVE people AS ${current_applicants},
pairs AS ${near_duplicate_applicants},
reachable(applicant_id, other) AS (
  SELECT applicant_id, applicant_id FROM people
  UNION
  SELECT applicant_id, if(other = id_a, id_b, id_a)
  FROM reachable JOIN pairs ON other IN (id_a, id_b)
),
persons AS (SELECT applicant_id, min(other) AS person_id FROM reachable GROUP BY ALL)
SELECT
  applicant_id,
  person_id,
  count(*) OVER person AS registrations,
  last(first_name IGNORE NULLS) OVER person AS first_name,
  last(last_name IGNORE NULLS) OVER person AS last_name,
  last(date_of_birth IGNORE NULLS) OVER person AS date_of_birth,
  last(email IGNORE NULLS) OVER person AS email,
  last(phone IGNORE NULLS) OVER person AS phone,
  last(state IGNORE NULLS) OVER person AS state,
  last(postcode IGNORE NULLS) OVER person AS postcode
FROM people JOIN persons USING (applicant_id)
WINDOW person AS (
  PARTITION BY person_id ORDER BY valid_from, applicant_sk
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
