-- NULL and unmatched foreign keys of the sales fact.
WITH f AS (
  SELECT 'product_key' AS column_name, CAST(ProductKey AS BIGINT) AS v, SalesAmount,
         ProductKey IN (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL) AS known FROM fact_internet_sales
  UNION ALL SELECT 'customer_key', CAST(CustomerKey AS BIGINT), SalesAmount,
         CustomerKey IN (SELECT CustomerKey FROM dim_customer WHERE CustomerKey IS NOT NULL) FROM fact_internet_sales
  UNION ALL SELECT 'order_date_key', CAST(OrderDateKey AS BIGINT), SalesAmount,
         OrderDateKey IN (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL) FROM fact_internet_sales
  UNION ALL SELECT 'sales_territory_key', CAST(SalesTerritoryKey AS BIGINT), SalesAmount,
         SalesTerritoryKey IN (SELECT SalesTerritoryKey FROM dim_sales_territory WHERE SalesTerritoryKey IS NOT NULL) FROM fact_internet_sales
)
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT known) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT known) AS orphan_keys,
       CAST(coalesce(sum(CAST(SalesAmount AS DECIMAL(18,4))) FILTER (WHERE v IS NOT NULL AND NOT known), 0) AS DOUBLE) AS orphan_sales
FROM f GROUP BY column_name
