-- One row per product with its subcategory and category.
SELECT p.ProductKey AS product_key, p.EnglishProductName AS english_product_name,
       p.ProductSubcategoryKey AS product_subcategory_key,
       sc.EnglishProductSubcategoryName AS english_product_subcategory_name,
       sc.ProductCategoryKey AS product_category_key,
       c.EnglishProductCategoryName AS english_product_category_name
FROM dim_product p
LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, EnglishProductSubcategoryName, ProductCategoryKey
           FROM dim_product_subcategory) sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
  ON sc.ProductCategoryKey = c.ProductCategoryKey
