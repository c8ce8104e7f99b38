-- Rows, distinct and NULL keys, repeated and conflicting keys of each dimension.
WITH k(table_name, key, rows, variants) AS (
  SELECT 'dim_product', ProductKey, count(*), count(DISTINCT d) FROM dim_product d GROUP BY ProductKey
  UNION ALL SELECT 'dim_product_subcategory', ProductSubcategoryKey, count(*), count(DISTINCT d) FROM dim_product_subcategory d GROUP BY ProductSubcategoryKey
  UNION ALL SELECT 'dim_product_category', ProductCategoryKey, count(*), count(DISTINCT d) FROM dim_product_category d GROUP BY ProductCategoryKey
  UNION ALL SELECT 'dim_customer', CustomerKey, count(*), count(DISTINCT d) FROM dim_customer d GROUP BY CustomerKey
  UNION ALL SELECT 'dim_sales_territory', SalesTerritoryKey, count(*), count(DISTINCT d) FROM dim_sales_territory d GROUP BY SalesTerritoryKey
  UNION ALL SELECT 'dim_date', DateKey, count(*), count(DISTINCT d) FROM dim_date d GROUP BY DateKey
)
SELECT table_name, CAST(sum(rows) AS BIGINT) AS row_count,
       count(*) FILTER (WHERE key IS NOT NULL) AS distinct_keys,
       CAST(coalesce(sum(rows) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND rows > 1) AS repeated_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND variants > 1) AS conflicting_keys
FROM k GROUP BY table_name
