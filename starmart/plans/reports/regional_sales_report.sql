SELECT year(o_orderdate)::INT AS order_year, r_name AS region_name,
       sum(coalesce(try_cast(l_extendedprice::TEXT AS DECIMAL(12, 2))::DECIMAL(20, 2)
                    * (1 - try_cast(l_discount::TEXT AS DECIMAL(4, 2))), 0)) AS net,
       count(DISTINCT l_orderkey) AS order_count
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
