-- Count, mean, sample standard deviation, minimum and maximum of five sale measures,
-- from exact sums of values and squares.
WITH v AS (
  SELECT 1 AS o, 'order_quantity' AS measure, CAST(OrderQuantity AS DECIMAL(18,0)) AS x, CAST(OrderQuantity AS DOUBLE) AS d FROM fact_internet_sales
  UNION ALL SELECT 2, 'unit_price', CAST(UnitPrice AS DECIMAL(18,4)), UnitPrice FROM fact_internet_sales
  UNION ALL SELECT 3, 'sales_amount', CAST(SalesAmount AS DECIMAL(18,4)), SalesAmount FROM fact_internet_sales
  UNION ALL SELECT 4, 'tax_amt', CAST(TaxAmt AS DECIMAL(18,4)), TaxAmt FROM fact_internet_sales
  UNION ALL SELECT 5, 'freight', CAST(Freight AS DECIMAL(18,4)), Freight FROM fact_internet_sales
),
a AS (
  SELECT o, measure, count(x) AS n, CAST(SUM(x) AS DOUBLE) AS s1, CAST(SUM(x * x) AS DOUBLE) AS s2,
         min(d) AS mn, max(d) AS mx
  FROM v GROUP BY o, measure
)
SELECT measure, n AS non_null_count,
       CASE WHEN n > 0 THEN s1 / CAST(n AS DOUBLE) END AS mean,
       CASE WHEN n >= 2 THEN sqrt(greatest((s2 - s1 * s1 / CAST(n AS DOUBLE)) / (CAST(n AS DOUBLE) - 1.0), 0.0)) END AS stddev,
       mn AS min, mx AS max
FROM a ORDER BY o
