-- Each applicant's current version after a merge of the log.
SELECT applicant_id, max(applicant_sk) AS applicant_sk,
       arg_max(valid_from, applicant_sk) AS version_from
FROM ${merge_applicant_history}
WHERE is_current
GROUP BY ALL
