WITH o AS (
  SELECT CustomerKey AS c, SalesOrderNumber AS n, min(OrderDate)::DATE AS a, max(ShipDate)::DATE AS z
  FROM fact_internet_sales WHERE CustomerKey IS NOT NULL GROUP BY 1, 2 HAVING min(OrderDate)::DATE <= max(ShipDate)::DATE
)
SELECT x.c AS customer_key, x.n AS first_order, y.n AS second_order,
  (least(x.z, y.z) - greatest(x.a, y.a) + 1)::INT AS shared_days
FROM o x JOIN o y ON x.c = y.c AND (x.a < y.a OR x.a = y.a AND x.n < y.n) AND y.a <= x.z
