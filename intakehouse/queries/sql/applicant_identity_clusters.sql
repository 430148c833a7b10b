-- The lowest id that each applicant can reach through shared emails and phones.
WITH RECURSIVE contacts AS (
  SELECT applicant_id, 'email ' || email AS contact FROM stored_applicants WHERE email <> ''
  UNION
  SELECT applicant_id, 'phone ' || phone FROM stored_applicants WHERE trim(phone, '0') <> ''
),
reached(applicant_id, other) AS (
  SELECT applicant_id, applicant_id FROM stored_applicants
  UNION
  SELECT reached.applicant_id, theirs.applicant_id
  FROM reached
  JOIN contacts AS ours ON ours.applicant_id = other
  JOIN contacts AS theirs USING (contact)
)
SELECT applicant_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
