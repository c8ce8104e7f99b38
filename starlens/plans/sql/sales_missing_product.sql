-- Sales whose product key is NULL or matches no product.
SELECT s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       s.RevisionNumber AS revision_number, s.ProductKey AS product_key,
       s.OrderDateKey AS order_date_key, s.SalesAmount AS sales_amount
FROM fact_internet_sales s
WHERE s.ProductKey IS NULL OR s.ProductKey NOT IN (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL)
