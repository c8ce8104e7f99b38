-- Sales of products whose names match the default family patterns.
SELECT s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       s.RevisionNumber AS revision_number, s.ProductKey AS product_key,
       p.EnglishProductName AS english_product_name, s.SalesAmount AS sales_amount
FROM fact_internet_sales s
JOIN (SELECT DISTINCT ProductKey, EnglishProductName FROM dim_product) p ON s.ProductKey = p.ProductKey
WHERE p.EnglishProductName LIKE 'Ridge-200 Black%' OR p.EnglishProductName LIKE 'Ridge-200 Silver%'
