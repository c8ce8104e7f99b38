WITH sale AS (
  SELECT f.*, row_number() OVER () AS i, p.ProductAlternateKey AS product, OrderDate::DATE AS day
  FROM fact_internet_sales f LEFT JOIN dim_product p USING (ProductKey)
), version AS (
  SELECT i, arg_max({'key': v.ProductKey, 'price': v.ListPrice}, {'start': v.StartDate, 'key': v.ProductKey}) AS v
  FROM sale JOIN dim_product v ON v.ProductAlternateKey = product
    AND day >= v.StartDate::DATE AND (v.EndDate IS NULL OR day <= v.EndDate::DATE)
  GROUP BY i
)
SELECT SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
  RevisionNumber AS revision_number, ProductKey AS product_key, v.key AS version_key, v.price AS version_list_price,
  v.key <> ProductKey AS other_version
FROM sale LEFT JOIN version USING (i)
