-- Sales per (yearly income, product category), each sale counted once.
WITH hierarchy AS (
  SELECT p.ProductKey, c.EnglishProductCategoryName
  FROM dim_product p
  LEFT JOIN dim_product_subcategory sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN dim_product_category c ON sc.ProductCategoryKey = c.ProductCategoryKey
)
SELECT c.YearlyIncome AS yearly_income, h.EnglishProductCategoryName AS english_product_category_name,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT CustomerKey, YearlyIncome FROM dim_customer) c ON s.CustomerKey = c.CustomerKey
LEFT JOIN (SELECT DISTINCT ProductKey, EnglishProductCategoryName FROM hierarchy) h ON s.ProductKey = h.ProductKey
GROUP BY 1, 2
ORDER BY yearly_income ASC NULLS FIRST, total_sales DESC NULLS LAST, english_product_category_name ASC NULLS FIRST
