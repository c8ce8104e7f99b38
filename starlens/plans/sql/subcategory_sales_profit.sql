-- Sales and profit per subcategory name over sales that reach a subcategory.
SELECT sc.EnglishProductSubcategoryName AS english_product_subcategory_name,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4)) - CAST(s.TotalProductCost AS DECIMAL(18,4))) AS DOUBLE) AS profit_margin
FROM fact_internet_sales s
JOIN dim_product p ON s.ProductKey = p.ProductKey
JOIN dim_product_subcategory sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
GROUP BY sc.EnglishProductSubcategoryName
ORDER BY total_sales DESC NULLS LAST, english_product_subcategory_name
