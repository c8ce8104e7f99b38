-- Sales per territory group, NULL group for missing territories.
SELECT t.SalesTerritoryGroup AS sales_territory_group,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY t.SalesTerritoryGroup
ORDER BY total_sales DESC NULLS LAST, sales_territory_group ASC NULLS LAST
