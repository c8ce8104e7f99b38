-- The six business questions as one long table: report, group values as text, sales, profit.
WITH s AS (
  SELECT ProductKey, CustomerKey, SalesTerritoryKey, CAST(SalesAmount AS DECIMAL(18,4)) AS amount,
         CAST(SalesAmount AS DECIMAL(18,4)) - CAST(TotalProductCost AS DECIMAL(18,4)) AS profit
  FROM fact_internet_sales
),
p AS (SELECT DISTINCT ProductKey, EnglishProductName FROM dim_product),
cu AS (SELECT DISTINCT CustomerKey, YearlyIncome, EnglishOccupation FROM dim_customer),
hier AS (
  SELECT DISTINCT pr.ProductKey, c.EnglishProductCategoryName
  FROM dim_product pr
  LEFT JOIN dim_product_subcategory sc ON pr.ProductSubcategoryKey = sc.ProductSubcategoryKey
  LEFT JOIN dim_product_category c ON sc.ProductCategoryKey = c.ProductCategoryKey
),
parts AS (
  SELECT 0 AS o, 'product' AS report, p.EnglishProductName AS g1, CAST(NULL AS VARCHAR) AS g2,
         CAST(NULL AS DOUBLE) AS inc, SUM(amount) AS t, SUM(profit) AS pm
  FROM s LEFT JOIN p ON s.ProductKey = p.ProductKey GROUP BY p.EnglishProductName
  UNION ALL
  SELECT 1, 'category', c.EnglishProductCategoryName, NULL, NULL, SUM(amount), SUM(profit)
  FROM s JOIN dim_product pr ON s.ProductKey = pr.ProductKey
  JOIN dim_product_subcategory sc ON pr.ProductSubcategoryKey = sc.ProductSubcategoryKey
  JOIN dim_product_category c ON sc.ProductCategoryKey = c.ProductCategoryKey
  GROUP BY c.EnglishProductCategoryName
  UNION ALL
  SELECT 2, 'subcategory', sc.EnglishProductSubcategoryName, NULL, NULL, SUM(amount), SUM(profit)
  FROM s JOIN dim_product pr ON s.ProductKey = pr.ProductKey
  JOIN dim_product_subcategory sc ON pr.ProductSubcategoryKey = sc.ProductSubcategoryKey
  GROUP BY sc.EnglishProductSubcategoryName
  UNION ALL
  SELECT 3, 'territory', t.SalesTerritoryGroup, NULL, NULL, SUM(amount), NULL
  FROM s LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup FROM dim_sales_territory) t
    ON s.SalesTerritoryKey = t.SalesTerritoryKey
  GROUP BY t.SalesTerritoryGroup
  UNION ALL
  SELECT 4, 'income', CAST(cu.YearlyIncome AS VARCHAR), NULL, NULL, SUM(amount), NULL
  FROM s LEFT JOIN cu ON s.CustomerKey = cu.CustomerKey GROUP BY cu.YearlyIncome
  UNION ALL
  SELECT 5, 'occupation', cu.EnglishOccupation, NULL, NULL, SUM(amount), NULL
  FROM s LEFT JOIN cu ON s.CustomerKey = cu.CustomerKey GROUP BY cu.EnglishOccupation
  UNION ALL
  SELECT 6, 'income_category', CAST(cu.YearlyIncome AS VARCHAR), h.EnglishProductCategoryName, cu.YearlyIncome,
         SUM(amount), NULL
  FROM s LEFT JOIN cu ON s.CustomerKey = cu.CustomerKey LEFT JOIN hier h ON s.ProductKey = h.ProductKey
  GROUP BY cu.YearlyIncome, h.EnglishProductCategoryName
)
SELECT report, g1 AS group_1, g2 AS group_2, CAST(t AS DOUBLE) AS total_sales, CAST(pm AS DOUBLE) AS profit_margin
FROM parts
ORDER BY o, CASE WHEN report = 'income_category' THEN inc END ASC NULLS FIRST,
         total_sales DESC NULLS LAST, group_1 NULLS LAST, group_2 NULLS LAST
