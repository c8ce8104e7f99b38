-- Sales and line counts per (order calendar year, territory group).
SELECT d.CalendarYear AS calendar_year, t.SalesTerritoryGroup AS sales_territory_group,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       COUNT(*) AS sale_count
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT DateKey, CalendarYear FROM dim_date) d ON s.OrderDateKey = d.DateKey
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2
ORDER BY calendar_year ASC NULLS LAST, total_sales DESC NULLS LAST, sales_territory_group ASC NULLS LAST
