-- The checks of the preference fact.
SELECT * EXCLUDE (suite, run_passed) FROM ${quality_report} WHERE suite = 'fact_preference'
