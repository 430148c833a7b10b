-- Keys on more than one staged row.
SELECT
  entity, source_key, count(*) AS row_count, count(DISTINCT content) AS variants,
  count(DISTINCT load_ts) AS loads, min(load_ts) AS first_load, max(load_ts) AS last_load
FROM ${staged_rows}
GROUP BY ALL
HAVING row_count > 1
