-- Sales per customer occupation text as stored.
SELECT c.EnglishOccupation AS english_occupation,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT CustomerKey, EnglishOccupation FROM dim_customer) c ON s.CustomerKey = c.CustomerKey
GROUP BY c.EnglishOccupation
ORDER BY total_sales DESC NULLS LAST, english_occupation ASC NULLS LAST
