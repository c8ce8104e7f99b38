-- Share of revenue from the default product families.
WITH t AS (
  SELECT COALESCE(SUM(CASE WHEN p.EnglishProductName LIKE 'Ridge-200 Black%'
                             OR p.EnglishProductName LIKE 'Ridge-200 Silver%'
                           THEN CAST(s.SalesAmount AS DECIMAL(18,4)) END), 0) AS m,
         SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS t
  FROM fact_internet_sales s
  LEFT JOIN (SELECT DISTINCT ProductKey, EnglishProductName FROM dim_product) p ON s.ProductKey = p.ProductKey
)
SELECT CAST(m AS DOUBLE) AS matched_sales, CAST(t AS DOUBLE) AS total_sales,
       CASE WHEN t IS NULL OR t = 0 THEN NULL
            ELSE ROUND(100.0 * CAST(m AS DOUBLE) / CAST(t AS DOUBLE), 2) END AS share_pct
FROM t
