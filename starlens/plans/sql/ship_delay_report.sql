-- Days from order to shipment per (order year, territory group), with late shipments.
SELECT year(s.OrderDate) AS order_year, t.SalesTerritoryGroup AS sales_territory_group,
       count(*) AS sale_count,
       ROUND(CAST(SUM(date_diff('day', CAST(s.OrderDate AS DATE), CAST(s.ShipDate AS DATE))) AS DOUBLE)
             / count(date_diff('day', CAST(s.OrderDate AS DATE), CAST(s.ShipDate AS DATE))), 4) AS avg_days_to_ship,
       CAST(max(date_diff('day', CAST(s.OrderDate AS DATE), CAST(s.ShipDate AS DATE))) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE s.ShipDate > s.DueDate) AS late_count
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2
ORDER BY order_year NULLS LAST, sales_territory_group NULLS LAST
