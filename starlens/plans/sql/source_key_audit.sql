-- Presence, type, type agreement and NULL count of the twelve declared keys.
WITH keys(table_name, column_name, stored, family) AS (VALUES
  ('fact_internet_sales', 'product_key', 'ProductKey', 'product_key'),
  ('fact_internet_sales', 'customer_key', 'CustomerKey', 'customer_key'),
  ('fact_internet_sales', 'order_date_key', 'OrderDateKey', 'order_date_key'),
  ('fact_internet_sales', 'sales_territory_key', 'SalesTerritoryKey', 'sales_territory_key'),
  ('dim_product', 'product_key', 'ProductKey', 'product_key'),
  ('dim_product', 'product_subcategory_key', 'ProductSubcategoryKey', 'product_subcategory_key'),
  ('dim_product_subcategory', 'product_subcategory_key', 'ProductSubcategoryKey', 'product_subcategory_key'),
  ('dim_product_subcategory', 'product_category_key', 'ProductCategoryKey', 'product_category_key'),
  ('dim_product_category', 'product_category_key', 'ProductCategoryKey', 'product_category_key'),
  ('dim_customer', 'customer_key', 'CustomerKey', 'customer_key'),
  ('dim_sales_territory', 'sales_territory_key', 'SalesTerritoryKey', 'sales_territory_key'),
  ('dim_date', 'date_key', 'DateKey', 'order_date_key')
),
typed AS (
  SELECT k.*, CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type
  FROM keys k LEFT JOIN information_schema.columns c ON c.table_name = k.table_name AND c.column_name = k.stored
),
nulls(table_name, column_name, null_count) AS (
  SELECT 'fact_internet_sales', 'product_key', count(*) FILTER (WHERE ProductKey IS NULL) FROM fact_internet_sales
  UNION ALL SELECT 'fact_internet_sales', 'customer_key', count(*) FILTER (WHERE CustomerKey IS NULL) FROM fact_internet_sales
  UNION ALL SELECT 'fact_internet_sales', 'order_date_key', count(*) FILTER (WHERE OrderDateKey IS NULL) FROM fact_internet_sales
  UNION ALL SELECT 'fact_internet_sales', 'sales_territory_key', count(*) FILTER (WHERE SalesTerritoryKey IS NULL) FROM fact_internet_sales
  UNION ALL SELECT 'dim_product', 'product_key', count(*) FILTER (WHERE ProductKey IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product', 'product_subcategory_key', count(*) FILTER (WHERE ProductSubcategoryKey IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product_subcategory', 'product_subcategory_key', count(*) FILTER (WHERE ProductSubcategoryKey IS NULL) FROM dim_product_subcategory
  UNION ALL SELECT 'dim_product_subcategory', 'product_category_key', count(*) FILTER (WHERE ProductCategoryKey IS NULL) FROM dim_product_subcategory
  UNION ALL SELECT 'dim_product_category', 'product_category_key', count(*) FILTER (WHERE ProductCategoryKey IS NULL) FROM dim_product_category
  UNION ALL SELECT 'dim_customer', 'customer_key', count(*) FILTER (WHERE CustomerKey IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_sales_territory', 'sales_territory_key', count(*) FILTER (WHERE SalesTerritoryKey IS NULL) FROM dim_sales_territory
  UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE DateKey IS NULL) FROM dim_date
)
SELECT t.table_name, t.column_name, t.data_type IS NOT NULL AS present, t.data_type,
       CASE WHEN t.data_type IS NULL THEN NULL
            ELSE (SELECT count(DISTINCT u.data_type) = 1 FROM typed u WHERE u.family = t.family AND u.data_type IS NOT NULL) END AS types_match,
       CAST(CASE WHEN t.data_type IS NULL THEN NULL ELSE n.null_count END AS BIGINT) AS null_count
FROM typed t JOIN nulls n USING (table_name, column_name)
