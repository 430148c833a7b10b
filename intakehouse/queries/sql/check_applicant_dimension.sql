-- The checks of the applicant dimension.
SELECT * EXCLUDE (suite, run_passed) FROM ${quality_report} WHERE suite = 'dim_applicant'
