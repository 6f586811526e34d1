"""Reference SQL for the jobs in ``arbor.plans.orders`` (DuckDB dialect),
stating what each returns over the order tables."""

NATION_DOCUMENTS = """
WITH seg AS (SELECT c_nationkey AS k, c_mktsegment, count(c_custkey) AS n FROM customer GROUP BY 1, 2),
c AS (SELECT k, sum(n)::BIGINT AS total,
             list({'c_mktsegment': c_mktsegment, 'count': n} ORDER BY c_mktsegment NULLS FIRST) AS hist
      FROM seg GROUP BY k),
o AS (SELECT c_nationkey AS k, list_sort(list_distinct(list(o_orderpriority))) AS prios
      FROM orders JOIN customer ON o_custkey = c_custkey GROUP BY 1)
SELECT n_nationkey::BIGINT AS nation__id, n_name AS nation_n_name,
       coalesce(total, 0)::BIGINT AS customers_total,
       coalesce(hist, []::STRUCT(c_mktsegment VARCHAR, count BIGINT)[]) AS customers_per_segment,
       coalesce(prios, []::VARCHAR[]) AS order_priorities
FROM nation LEFT JOIN c ON c.k = n_nationkey LEFT JOIN o ON o.k = n_nationkey
"""

CUSTOMERS_PER_NATION_SEGMENT = """
SELECT n_nationkey::BIGINT AS nation__id, c_mktsegment, count(c_custkey)::BIGINT AS customers
FROM customer JOIN nation ON c_nationkey::BIGINT = n_nationkey::BIGINT
GROUP BY 1, 2
"""

ORDER_LINE_SUMMARY = """
WITH l AS (SELECT l_orderkey::BIGINT AS k,
                  list({'l_returnflag': l_returnflag, 'l_linestatus': l_linestatus}
                       ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST) AS lines,
                  count(*) AS n
           FROM lineitem GROUP BY 1)
SELECT o_orderkey::BIGINT AS orders__id,
       coalesce(l.lines, []::STRUCT(l_returnflag VARCHAR, l_linestatus VARCHAR)[]) AS lines,
       coalesce(l.n, 0)::BIGINT AS lines_total
FROM orders LEFT JOIN l ON l.k = o_orderkey::BIGINT
"""

ORDERS_WITH_REGION = """
SELECT o_orderkey::BIGINT AS orders__id, n_regionkey::BIGINT AS region__id
FROM orders JOIN customer ON o_custkey::BIGINT = c_custkey::BIGINT
JOIN nation ON c_nationkey::BIGINT = n_nationkey::BIGINT
"""

LINEITEM_UP_TO_REGION = """
SELECT l_orderkey::BIGINT AS l_orderkey, l_linenumber::BIGINT AS l_linenumber, l_returnflag,
       l_linestatus, l_quantity, o_orderkey::BIGINT AS o_orderkey, o_orderstatus, o_orderpriority,
       o_totalprice, o_orderdate, c_custkey::BIGINT AS c_custkey, c_name, c_mktsegment,
       n_nationkey::BIGINT AS n_nationkey, n_name, r_regionkey::BIGINT AS r_regionkey, r_name
FROM lineitem JOIN orders ON l_orderkey::BIGINT = o_orderkey::BIGINT
JOIN customer ON o_custkey::BIGINT = c_custkey::BIGINT
JOIN nation ON c_nationkey::BIGINT = n_nationkey::BIGINT
JOIN region ON n_regionkey::BIGINT = r_regionkey::BIGINT
"""

NATION_SUPPLIER_CUSTOMER_COUNTS = """
WITH s AS (SELECT s_nationkey::BIGINT AS k, count(*) AS n, sum(s_acctbal) AS bal FROM supplier GROUP BY 1),
c AS (SELECT c_nationkey::BIGINT AS k, count(*) AS n FROM customer GROUP BY 1)
SELECT n_nationkey::BIGINT AS nation__id, coalesce(s.n, 0)::BIGINT AS suppliers_total,
       coalesce(c.n, 0)::BIGINT AS customers_total, s.bal AS supplier_acctbal_total
FROM nation LEFT JOIN s ON s.k = n_nationkey::BIGINT LEFT JOIN c ON c.k = n_nationkey::BIGINT
"""
