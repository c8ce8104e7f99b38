SELECT l_orderkey, l_linenumber, o_custkey, o_orderdate, l_shipdate, l_extendedprice
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate >= o_orderdate AND l_shipdate <= o_orderdate + INTERVAL 90 DAY
