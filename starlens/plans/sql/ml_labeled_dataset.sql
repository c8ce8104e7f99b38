-- Sales with a matching product, their measures, territory group and category.
WITH product_side AS (
  SELECT p.ProductKey, c.EnglishProductCategoryName
  FROM (SELECT DISTINCT ProductKey, ProductSubcategoryKey FROM dim_product) p
  LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, ProductCategoryKey FROM dim_product_subcategory) sc
    ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
    ON sc.ProductCategoryKey = c.ProductCategoryKey
)
SELECT s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       s.RevisionNumber AS revision_number, s.CustomerKey AS customer_key,
       t.SalesTerritoryGroup AS sales_territory_group, s.OrderQuantity AS order_quantity,
       s.SalesAmount AS sales_amount, s.Freight AS freight,
       ps.EnglishProductCategoryName AS english_product_category_name
FROM fact_internet_sales s
JOIN product_side ps ON s.ProductKey = ps.ProductKey
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
