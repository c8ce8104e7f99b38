-- Complete labelled examples with their label and unscaled feature list.
WITH product_side AS (
  SELECT p.ProductKey, c.EnglishProductCategoryName
  FROM (SELECT DISTINCT ProductKey, ProductSubcategoryKey FROM dim_product) p
  LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, ProductCategoryKey FROM dim_product_subcategory) sc
    ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
    ON sc.ProductCategoryKey = c.ProductCategoryKey
),
labeled AS (
  SELECT s.*, ps.EnglishProductCategoryName AS category
  FROM fact_internet_sales s JOIN product_side ps ON s.ProductKey = ps.ProductKey
),
idx AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label
  FROM labeled WHERE category IS NOT NULL GROUP BY category
)
SELECT l.SalesOrderNumber AS sales_order_number, l.SalesOrderLineNumber AS sales_order_line_number,
       l.RevisionNumber AS revision_number, i.label,
       [CAST(l.OrderQuantity AS DOUBLE), l.SalesAmount, l.Freight] AS features
FROM labeled l JOIN idx i ON l.category = i.category
WHERE l.OrderQuantity IS NOT NULL AND l.SalesAmount IS NOT NULL AND l.Freight IS NOT NULL
