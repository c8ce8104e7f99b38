-- Sales per product alternate key across its price versions.
WITH j AS (
  SELECT p.ProductAlternateKey, coalesce(p.Status = 'Current', false) AS is_current,
         CAST(s.SalesAmount AS DECIMAL(18,4)) AS amount,
         CAST(s.SalesAmount AS DECIMAL(18,4)) - CAST(s.TotalProductCost AS DECIMAL(18,4)) AS profit
  FROM fact_internet_sales s
  LEFT JOIN (SELECT DISTINCT ProductKey, ProductAlternateKey, Status FROM dim_product) p ON s.ProductKey = p.ProductKey
),
v AS (SELECT ProductAlternateKey, count(DISTINCT ProductKey) AS versions FROM dim_product GROUP BY 1)
SELECT j.ProductAlternateKey AS product_alternate_key, coalesce(v.versions, 0) AS versions,
       CAST(SUM(amount) AS DOUBLE) AS total_sales, CAST(SUM(profit) AS DOUBLE) AS profit_margin,
       CAST(SUM(amount) FILTER (WHERE is_current) AS DOUBLE) AS current_version_sales,
       CAST(SUM(amount) FILTER (WHERE NOT is_current) AS DOUBLE) AS older_version_sales
FROM j LEFT JOIN v ON j.ProductAlternateKey IS NOT DISTINCT FROM v.ProductAlternateKey
GROUP BY j.ProductAlternateKey, v.versions
ORDER BY total_sales DESC NULLS LAST, product_alternate_key NULLS LAST
