WITH latest AS (
  SELECT * FROM fact_internet_sales
  QUALIFY row_number() OVER (
    PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY RevisionNumber DESC) = 1
), checked AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber,
    nullif(concat_ws(',',
      CASE WHEN NOT EXISTS (FROM dim_product d WHERE d.ProductKey = l.ProductKey) THEN 'product_key' END,
      CASE WHEN NOT EXISTS (FROM dim_customer d WHERE d.CustomerKey = l.CustomerKey) THEN 'customer_key' END,
      CASE WHEN NOT EXISTS (FROM dim_date d WHERE d.DateKey = l.OrderDateKey) THEN 'order_date_key' END,
      CASE WHEN NOT EXISTS (FROM dim_sales_territory d WHERE d.SalesTerritoryKey = l.SalesTerritoryKey)
        THEN 'sales_territory_key' END,
      CASE WHEN SalesAmount IS NULL THEN 'sales_amount' END), '') AS faults
  FROM latest l
)
SELECT SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
  RevisionNumber AS revision_number, faults IS NULL AS accepted, faults
FROM checked
