-- Join growth, duplicate joined rows and key NULLs of sales joined to four raw dimensions.
WITH j AS (
  SELECT s.*, p.* EXCLUDE (ProductKey), c.* EXCLUDE (CustomerKey), d.* EXCLUDE (DateKey), t.* EXCLUDE (SalesTerritoryKey)
  FROM fact_internet_sales s
  LEFT JOIN dim_product p ON s.ProductKey = p.ProductKey
  LEFT JOIN dim_customer c ON s.CustomerKey = c.CustomerKey
  LEFT JOIN dim_date d ON s.OrderDateKey = d.DateKey
  LEFT JOIN dim_sales_territory t ON s.SalesTerritoryKey = t.SalesTerritoryKey
),
g AS (SELECT *, count(*) AS n FROM j GROUP BY ALL),
v("check", column_name, value) AS (
  SELECT 'rows_before', NULL, (SELECT count(*) FROM fact_internet_sales)
  UNION ALL SELECT 'rows_after', NULL, (SELECT count(*) FROM j)
  UNION ALL SELECT 'row_delta', NULL, (SELECT count(*) FROM j) - (SELECT count(*) FROM fact_internet_sales)
  UNION ALL SELECT 'duplicate_groups', NULL, (SELECT count(*) FROM g WHERE n > 1)
  UNION ALL SELECT 'surplus_rows', NULL, (SELECT coalesce(sum(n - 1), 0) FROM g WHERE n > 1)
  UNION ALL SELECT 'null_count', 'product_key', (SELECT count(*) FROM j WHERE ProductKey IS NULL)
  UNION ALL SELECT 'null_count', 'customer_key', (SELECT count(*) FROM j WHERE CustomerKey IS NULL)
  UNION ALL SELECT 'null_count', 'order_date_key', (SELECT count(*) FROM j WHERE OrderDateKey IS NULL)
  UNION ALL SELECT 'null_count', 'sales_territory_key', (SELECT count(*) FROM j WHERE SalesTerritoryKey IS NULL)
  UNION ALL SELECT 'null_count', 'sales_amount', (SELECT count(*) FROM j WHERE SalesAmount IS NULL)
)
SELECT "check", CAST(column_name AS VARCHAR) AS column_name, CAST(value AS BIGINT) AS value FROM v
