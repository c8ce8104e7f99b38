-- Categories numbered from 0 by descending example count, ties by name.
WITH product_side AS (
  SELECT p.ProductKey, c.EnglishProductCategoryName
  FROM (SELECT DISTINCT ProductKey, ProductSubcategoryKey FROM dim_product) p
  LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, ProductCategoryKey FROM dim_product_subcategory) sc
    ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
    ON sc.ProductCategoryKey = c.ProductCategoryKey
),
counts AS (
  SELECT ps.EnglishProductCategoryName AS english_product_category_name, count(*) AS example_count
  FROM fact_internet_sales s JOIN product_side ps ON s.ProductKey = ps.ProductKey
  WHERE ps.EnglishProductCategoryName IS NOT NULL
  GROUP BY 1
)
SELECT english_product_category_name, example_count,
       CAST(row_number() OVER (ORDER BY example_count DESC, english_product_category_name) - 1 AS DOUBLE) AS label
FROM counts
