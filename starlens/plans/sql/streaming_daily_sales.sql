-- Final running sales and line count per order day, late lines included.
SELECT CAST(OrderDate AS DATE) AS order_day,
       CAST(SUM(CAST(SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, count(*) AS sale_count
FROM fact_internet_sales
GROUP BY 1
