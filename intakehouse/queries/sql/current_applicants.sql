-- Each applicant's current stored version, the newest if there are several.
FROM stored_applicants
WHERE is_current
QUALIFY applicant_sk = max(applicant_sk) OVER (PARTITION BY applicant_id)
