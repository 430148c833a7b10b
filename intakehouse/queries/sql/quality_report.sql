-- The thirteen checks.
WITH suites(suite, names) AS (
  VALUES
    ('dim_applicant', ['one_current', 'closed_has_end', 'current_is_open', 'keys_not_null']),
    ('fact_preference', ['business_key', 'fk_applicant', 'fk_course', 'accepted_offered',
                         'code_format', 'below_cutoff']),
    ('mart', ['mart_grain', 'row_counts', 'mart_coverage'])
),
counts AS (
  SELECT check_name, count(*) AS found FROM ${quality_violation_rows} GROUP BY ALL
  UNION ALL
  SELECT 'row_counts', abs(count(*) - (SELECT count(*) FROM stored_applicants WHERE is_current))
  FROM ${accepted_offers}
),
results AS (
  SELECT
    suite, check_name,
    if(check_name = 'below_cutoff', 'warn', 'error') AS severity,
    coalesce(found, 0) AS violations,
    CASE WHEN violations = 0 THEN 'PASS' WHEN severity = 'warn' THEN 'WARN' ELSE 'FAIL' END
      AS status
  FROM (SELECT suite, unnest(names) AS check_name FROM suites) LEFT JOIN counts USING (check_name)
)
SELECT *, bool_and(status <> 'FAIL') OVER () AS run_passed FROM results
