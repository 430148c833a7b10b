-- One row per violation of each check that has rows to name.
WITH mart AS ${accepted_offers}
SELECT 'one_current' AS check_name, applicant_id::VARCHAR AS offender
FROM stored_applicants WHERE is_current GROUP BY applicant_id HAVING count(*) > 1
UNION ALL
SELECT 'closed_has_end', applicant_sk
FROM stored_applicants WHERE NOT is_current AND valid_to IS NULL
UNION ALL
SELECT 'current_is_open', applicant_sk
FROM stored_applicants WHERE is_current AND valid_to IS NOT NULL
UNION ALL
SELECT 'keys_not_null', applicant_sk
FROM stored_applicants WHERE applicant_sk IS NULL OR applicant_id IS NULL
UNION ALL
SELECT 'business_key', min(preference_id)
FROM stored_preferences GROUP BY applicant_id, course_code, application_year HAVING count(*) > 1
UNION ALL
SELECT 'fk_applicant', preference_id
FROM stored_preferences ANTI JOIN stored_applicants USING (applicant_sk)
UNION ALL
SELECT 'fk_course', preference_id FROM stored_preferences ANTI JOIN stored_courses USING (course_sk)
UNION ALL
SELECT 'accepted_offered', preference_id
FROM stored_preferences WHERE response = 'Accepted' AND offer_status <> 'Offered'
UNION ALL
SELECT 'code_format', course_code
FROM stored_courses WHERE NOT regexp_full_match(course_code, '[A-Z]{2,4}-[A-Z]{2,4}[0-9]{1,3}')
UNION ALL
SELECT 'below_cutoff', preference_id FROM ${offers_below_cutoff}
UNION ALL
SELECT 'mart_grain', applicant_id FROM mart GROUP BY applicant_id HAVING count(*) > 1
UNION ALL
SELECT 'mart_coverage', preference_id
FROM stored_preferences LEFT JOIN mart USING (applicant_id)
WHERE response = 'Accepted' AND mart.course_code IS NULL
