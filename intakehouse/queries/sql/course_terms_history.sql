-- The loads in which a course's cutoff, subsidy or status changed.
WITH sent AS (
  SELECT *, (atar_cutoff, csp_available, is_active) AS terms
  FROM ${stage_courses}
  QUALIFY row_number() OVER (
    PARTITION BY course_code, load_ts
    ORDER BY course_name, institution_code, institution_name, campus, study_mode, duration_years,
             atar_cutoff, csp_available, is_active
  ) = 1
),
opening AS (
  FROM sent
  QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY course_code ORDER BY load_ts)
)
SELECT
  course_code, (row_number() OVER history)::INTEGER AS version_no,
  atar_cutoff, csp_available, is_active,
  load_ts AS valid_from, lead(load_ts) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY course_code ORDER BY load_ts)
