-- Sales, profit and buying customers per value of four customer attributes.
WITH j AS (
  SELECT s.CustomerKey, c.EnglishEducation, c.Gender, c.MaritalStatus, c.CommuteDistance,
         CAST(s.SalesAmount AS DECIMAL(18,4)) AS amount,
         CAST(s.SalesAmount AS DECIMAL(18,4)) - CAST(s.TotalProductCost AS DECIMAL(18,4)) AS profit
  FROM fact_internet_sales s
  LEFT JOIN (SELECT DISTINCT CustomerKey, EnglishEducation, Gender, MaritalStatus, CommuteDistance FROM dim_customer) c
    ON s.CustomerKey = c.CustomerKey
),
seg AS (
  SELECT 0 AS o, 'english_education' AS segment, EnglishEducation AS value, amount, profit, CustomerKey FROM j
  UNION ALL SELECT 1, 'gender', Gender, amount, profit, CustomerKey FROM j
  UNION ALL SELECT 2, 'marital_status', MaritalStatus, amount, profit, CustomerKey FROM j
  UNION ALL SELECT 3, 'commute_distance', CommuteDistance, amount, profit, CustomerKey FROM j
)
SELECT segment, value, CAST(SUM(amount) AS DOUBLE) AS total_sales, CAST(SUM(profit) AS DOUBLE) AS profit_margin,
       count(DISTINCT CustomerKey) AS customers
FROM seg GROUP BY o, segment, value
ORDER BY o, total_sales DESC NULLS LAST, value NULLS LAST
