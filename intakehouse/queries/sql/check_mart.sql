-- The checks of the mart.
SELECT * EXCLUDE (suite, run_passed) FROM ${quality_report} WHERE suite = 'mart'
