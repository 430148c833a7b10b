-- Seven checks of the order tables.
WITH counts(check_name, severity, violations) AS (
  SELECT 'line_key', 'error', count(*)
  FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
  UNION ALL
  SELECT 'order_not_null', 'error', count(*)
  FROM orders WHERE o_custkey IS NULL OR o_orderdate IS NULL
  UNION ALL
  SELECT 'fk_customer', 'error', count(*) FROM orders ANTI JOIN customer ON o_custkey = c_custkey
  UNION ALL
  SELECT 'fk_order', 'error', count(*) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
  UNION ALL
  SELECT 'fk_part', 'error', count(*) FROM lineitem ANTI JOIN part ON l_partkey = p_partkey
  UNION ALL
  SELECT 'returned_is_final', 'error', count(*)
  FROM lineitem WHERE l_returnflag = 'R' AND l_linestatus <> 'F'
  UNION ALL
  SELECT 'order_has_lines', 'warn', count(*)
  FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
)
SELECT *, CASE WHEN violations = 0 THEN 'PASS' WHEN severity = 'warn' THEN 'WARN' ELSE 'FAIL' END
  AS status
FROM counts
