-- All pairs with the same birth date and postcode whose names are close.
WITH people AS (
  SELECT applicant_id, date_of_birth, postcode, lower(first_name || ' ' || last_name) AS name
  FROM ${current_applicants}
),
pairs AS (
  SELECT
    a.applicant_id AS id_a, b.applicant_id AS id_b, a.name AS name_a, b.name AS name_b,
    list_distinct(string_split(a.name || b.name, '')) AS letters
  FROM people AS a JOIN people AS b USING (date_of_birth, postcode)
  WHERE a.applicant_id < b.applicant_id
),
-- levenshtein counts bytes here, so each of a pair's letters is first given a one-byte stand-in.
coded AS (
  SELECT *, array_to_string(letters, '') AS wide,
         array_to_string(list_transform(letters, lambda letter, n: chr(n::INTEGER)), '') AS narrow
  FROM pairs
)
SELECT id_a, id_b, levenshtein(
  translate(name_a, wide, narrow), translate(name_b, wide, narrow)
)::INTEGER AS edits
FROM coded
WHERE edits <= 2
