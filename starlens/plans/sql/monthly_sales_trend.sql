-- Sales per (year, month, territory group) with the previous calendar month's total and change.
WITH m AS (
  SELECT d.CalendarYear AS calendar_year, d.MonthNumberOfYear AS month_number_of_year,
         t.SalesTerritoryGroup AS sales_territory_group,
         SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS total, count(*) AS sale_count,
         d.CalendarYear * 12 + d.MonthNumberOfYear - 1 AS month_index
  FROM fact_internet_sales s
  LEFT JOIN (SELECT DISTINCT DateKey, CalendarYear, MonthNumberOfYear FROM dim_date) d ON s.OrderDateKey = d.DateKey
  LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
    ON s.SalesTerritoryKey = t.SalesTerritoryKey
  GROUP BY 1, 2, 3, 6
)
SELECT m.calendar_year, m.month_number_of_year, m.sales_territory_group,
       CAST(m.total AS DOUBLE) AS total_sales, m.sale_count,
       CAST(p.total AS DOUBLE) AS prev_month_sales,
       CASE WHEN p.total IS NULL OR p.total = 0 THEN NULL
            ELSE ROUND(100.0 * (CAST(m.total AS DOUBLE) - CAST(p.total AS DOUBLE)) / CAST(p.total AS DOUBLE), 2) END AS mom_change_pct
FROM m LEFT JOIN m p ON p.month_index + 1 = m.month_index AND p.sales_territory_group IS NOT DISTINCT FROM m.sales_territory_group
ORDER BY calendar_year NULLS LAST, month_number_of_year NULLS LAST, sales_territory_group NULLS LAST
