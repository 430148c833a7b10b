-- The tracked columns in which a timely candidate differs from the current version.
FROM (
  SELECT
    applicant_id,
    unnest(['first_name', 'last_name', 'date_of_birth', 'email', 'phone', 'state', 'postcode'])
      AS column_name,
    unnest([held.first_name, held.last_name, held.date_of_birth::VARCHAR, held.email, held.phone,
            held.state, held.postcode]) AS old_value,
    unnest([sent.first_name, sent.last_name, sent.date_of_birth::VARCHAR, sent.email, sent.phone,
            sent.state, sent.postcode]) AS new_value,
    updated_date AS changed_on,
    applicant_sk IS NULL AS is_new
  FROM ${latest_applicants} AS sent LEFT JOIN ${current_applicants} AS held USING (applicant_id)
  WHERE applicant_sk IS NULL OR updated_date >= valid_from
)
WHERE old_value IS DISTINCT FROM new_value
