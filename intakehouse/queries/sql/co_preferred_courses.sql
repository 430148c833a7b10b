-- The five courses that share the most lists with each course.
WITH listed AS (
  SELECT *, count(*) OVER (PARTITION BY course_code) AS lists FROM ${preference_lists}
)
SELECT
  a.course_code,
  row_number() OVER (PARTITION BY a.course_code ORDER BY count(*) DESC, b.course_code)::INTEGER
    AS rank_no,
  b.course_code AS other_code,
  count(*) AS shared_lists,
  count(*) / (a.lists + b.lists - count(*)) AS overlap
FROM listed AS a JOIN listed AS b USING (applicant_id, application_year)
WHERE a.course_code <> b.course_code
GROUP BY a.course_code, b.course_code, a.lists, b.lists
QUALIFY rank_no <= 5
