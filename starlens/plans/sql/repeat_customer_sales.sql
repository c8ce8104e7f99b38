-- Share of revenue from customers with more than one distinct order, per year and territory group.
WITH rep AS (
  SELECT CustomerKey FROM fact_internet_sales WHERE CustomerKey IS NOT NULL
  GROUP BY CustomerKey HAVING count(DISTINCT SalesOrderNumber) > 1
),
j AS (
  SELECT year(s.OrderDate) AS order_year, t.SalesTerritoryGroup AS sales_territory_group, s.CustomerKey,
         CAST(s.SalesAmount AS DECIMAL(18,4)) AS amount, rep.CustomerKey IS NOT NULL AS is_repeat
  FROM fact_internet_sales s
  LEFT JOIN rep ON s.CustomerKey = rep.CustomerKey
  LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
    ON s.SalesTerritoryKey = t.SalesTerritoryKey
)
SELECT order_year, sales_territory_group,
       CAST(SUM(amount) AS DOUBLE) AS total_sales,
       CAST(coalesce(SUM(amount) FILTER (WHERE is_repeat), 0) AS DOUBLE) AS repeat_sales,
       CASE WHEN SUM(amount) IS NULL OR SUM(amount) = 0 THEN NULL
            ELSE ROUND(100.0 * CAST(coalesce(SUM(amount) FILTER (WHERE is_repeat), 0) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE), 2) END AS repeat_share_pct,
       count(DISTINCT CustomerKey) AS customers
FROM j GROUP BY 1, 2
ORDER BY order_year NULLS LAST, sales_territory_group NULLS LAST
