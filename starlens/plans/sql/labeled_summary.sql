-- Statistics of every labelled column (rows with a category), numbers from exact sums.
WITH product_side AS (
  SELECT p.ProductKey, c.EnglishProductCategoryName
  FROM (SELECT DISTINCT ProductKey, ProductSubcategoryKey FROM dim_product) p
  LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, ProductCategoryKey FROM dim_product_subcategory) sc
    ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
    ON sc.ProductCategoryKey = c.ProductCategoryKey
),
labeled AS (
  SELECT s.CustomerKey, t.SalesTerritoryGroup, s.OrderQuantity, s.SalesAmount, s.Freight,
         ps.EnglishProductCategoryName AS category
  FROM fact_internet_sales s
  JOIN product_side ps ON s.ProductKey = ps.ProductKey
  LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
    ON s.SalesTerritoryKey = t.SalesTerritoryKey
  WHERE ps.EnglishProductCategoryName IS NOT NULL
),
idx AS (
  SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS label
  FROM labeled GROUP BY category
),
r AS (SELECT l.*, i.label FROM labeled l JOIN idx i USING (category)),
num(o, column_name, x, d) AS (
  SELECT 1, 'customer_key', CAST(CustomerKey AS DECIMAL(20,0)), CAST(CustomerKey AS DOUBLE) FROM r
  UNION ALL SELECT 3, 'order_quantity', CAST(OrderQuantity AS DECIMAL(18,0)), CAST(OrderQuantity AS DOUBLE) FROM r
  UNION ALL SELECT 4, 'sales_amount', CAST(SalesAmount AS DECIMAL(18,4)), SalesAmount FROM r
  UNION ALL SELECT 5, 'freight', CAST(Freight AS DECIMAL(18,4)), Freight FROM r
  UNION ALL SELECT 7, 'label', CAST(label AS DECIMAL(18,0)), CAST(label AS DOUBLE) FROM r
),
ns AS (
  SELECT o, column_name, count(x) AS n, CAST(SUM(x) AS DOUBLE) AS s1, CAST(SUM(x * x) AS DOUBLE) AS s2,
         min(d) AS mn, max(d) AS mx
  FROM num GROUP BY o, column_name
),
txt(o, column_name, v) AS (
  SELECT 2, 'sales_territory_group', SalesTerritoryGroup FROM r
  UNION ALL SELECT 6, 'english_product_category_name', category FROM r
)
SELECT column_name, non_null_count, mean, stddev, min_number, max_number, min_text, max_text FROM (
  SELECT o, column_name, n AS non_null_count,
         CASE WHEN n > 0 THEN s1 / CAST(n AS DOUBLE) END AS mean,
         CASE WHEN n >= 2 THEN sqrt(greatest((s2 - s1 * s1 / CAST(n AS DOUBLE)) / (CAST(n AS DOUBLE) - 1.0), 0.0)) END AS stddev,
         mn AS min_number, mx AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
  FROM ns
  UNION ALL
  SELECT o, column_name, count(v), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         min(v), max(v)
  FROM txt GROUP BY o, column_name
) ORDER BY o
