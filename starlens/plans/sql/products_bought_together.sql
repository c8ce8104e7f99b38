WITH held AS (
  SELECT DISTINCT SalesOrderNumber AS o, EnglishProductName AS p
  FROM fact_internet_sales JOIN dim_product USING (ProductKey)
  WHERE EnglishProductName IS NOT NULL
), counts AS (
  SELECT p, count(*) AS n FROM held GROUP BY 1
), pairs AS (
  SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
)
SELECT pa AS product_a, pb AS product_b, pairs.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  pairs.n::DOUBLE * (SELECT count(DISTINCT o) FROM held)::DOUBLE / (a.n::DOUBLE * b.n::DOUBLE) AS lift
FROM pairs JOIN counts a ON a.p = pa JOIN counts b ON b.p = pb
ORDER BY 3 DESC, 1, 2
