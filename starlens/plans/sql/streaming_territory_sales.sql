-- Final running totals per territory group: sales and line count.
SELECT t.SalesTerritoryGroup AS sales_territory_group,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, count(*) AS sale_count
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1
