WITH sales AS (
  SELECT * FROM fact_internet_sales WHERE CustomerKey IS NOT NULL
), figures AS (
  SELECT CustomerKey, sum(SalesAmount::DECIMAL(18,4)) AS total, count(DISTINCT SalesOrderNumber) AS orders,
    min(OrderDate)::DATE AS first_date, max(OrderDate)::DATE AS last_date
  FROM sales GROUP BY 1
), main_group AS (
  SELECT CustomerKey, SalesTerritoryGroup
  FROM sales JOIN dim_sales_territory USING (SalesTerritoryKey)
  WHERE SalesTerritoryGroup IS NOT NULL
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY count(*) DESC, SalesTerritoryGroup) = 1
), incomes AS (
  SELECT DISTINCT CustomerKey, YearlyIncome FROM dim_customer
)
SELECT YearlyIncome AS yearly_income, SalesTerritoryGroup AS sales_territory_group,
  count(*) AS customers, sum(total)::DOUBLE AS total_sales, sum(orders)::BIGINT AS order_count,
  sum(total)::DOUBLE / count(*) AS avg_customer_sales,
  min(first_date) AS first_order_date, max(last_date) AS last_order_date,
  avg(last_date - first_date) AS avg_tenure_days
FROM figures LEFT JOIN main_group USING (CustomerKey) LEFT JOIN incomes USING (CustomerKey)
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
