-- Sales per exact customer yearly income.
SELECT c.YearlyIncome AS yearly_income,
       CAST(SUM(CAST(s.SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT CustomerKey, YearlyIncome FROM dim_customer) c ON s.CustomerKey = c.CustomerKey
GROUP BY c.YearlyIncome
ORDER BY total_sales DESC NULLS LAST, yearly_income ASC NULLS LAST
