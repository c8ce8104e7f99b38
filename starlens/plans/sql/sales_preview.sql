-- First ten denormalised sales by order number, line and revision.
SELECT s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       s.RevisionNumber AS revision_number, s.ProductKey AS product_key, s.CustomerKey AS customer_key,
       s.SalesAmount AS sales_amount, p.EnglishProductName AS english_product_name,
       c.EnglishOccupation AS english_occupation
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT ProductKey, EnglishProductName FROM dim_product) p ON s.ProductKey = p.ProductKey
LEFT JOIN (SELECT DISTINCT CustomerKey, EnglishOccupation FROM dim_customer) c ON s.CustomerKey = c.CustomerKey
ORDER BY sales_order_number, sales_order_line_number, revision_number
LIMIT 10
