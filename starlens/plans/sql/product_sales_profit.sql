-- Sales and profit per product name as stored, highest sales first.
SELECT p.EnglishProductName AS english_product_name,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4)) - CAST(s.TotalProductCost AS DECIMAL(18,4))) AS DOUBLE) AS profit_margin
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT ProductKey, EnglishProductName FROM dim_product) p ON s.ProductKey = p.ProductKey
GROUP BY p.EnglishProductName
ORDER BY total_sales DESC NULLS LAST, english_product_name ASC NULLS LAST
