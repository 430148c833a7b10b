-- The version in force on each offer day.
SELECT
  preference_id, fact.applicant_id, offer_date, held.applicant_sk AS as_of_sk, state, postcode,
  held.applicant_sk <> fact.applicant_sk AS differs
FROM stored_preferences AS fact
LEFT JOIN stored_applicants AS held
  ON held.applicant_id = fact.applicant_id
  AND valid_from <= offer_date AND coalesce(valid_to, DATE 'infinity') > offer_date
WHERE offer_date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY preference_id ORDER BY valid_from DESC, held.applicant_sk DESC
) = 1
