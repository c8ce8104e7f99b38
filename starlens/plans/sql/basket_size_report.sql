-- Orders, lines and order value per (order year, month, territory group).
WITH per_order AS (
  SELECT s.SalesOrderNumber, year(s.OrderDate) AS order_year, month(s.OrderDate) AS order_month,
         s.SalesTerritoryKey, count(*) AS lines, SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS value
  FROM fact_internet_sales s
  GROUP BY 1, 2, 3, 4
)
SELECT o.order_year, o.order_month, t.SalesTerritoryGroup AS sales_territory_group,
       count(*) AS orders, CAST(SUM(o.lines) AS BIGINT) AS lines,
       ROUND(CAST(SUM(o.lines) AS DOUBLE) / CAST(count(*) AS DOUBLE), 4) AS avg_lines_per_order,
       ROUND(CAST(SUM(o.value) AS DOUBLE) / CAST(count(*) AS DOUBLE), 4) AS avg_order_value,
       CAST(max(o.value) AS DOUBLE) AS max_order_value
FROM per_order o
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON o.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2, 3
ORDER BY order_year NULLS LAST, order_month NULLS LAST, sales_territory_group NULLS LAST
