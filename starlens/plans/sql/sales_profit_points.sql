-- One point per sale with its profit and category.
SELECT s.SalesAmount AS sales_amount,
       CAST(CAST(s.SalesAmount AS DECIMAL(18,4)) - CAST(s.TotalProductCost AS DECIMAL(18,4)) AS DOUBLE) AS profit_margin,
       h.EnglishProductCategoryName AS product_category,
       s.OrderQuantity AS order_quantity
FROM fact_internet_sales s
LEFT JOIN (
  SELECT DISTINCT p.ProductKey, c.EnglishProductCategoryName
  FROM dim_product p
  LEFT JOIN dim_product_subcategory sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN dim_product_category c ON sc.ProductCategoryKey = c.ProductCategoryKey
) h ON s.ProductKey = h.ProductKey
