WITH product AS (
  SELECT EnglishProductName AS name, sum(SalesAmount::DECIMAL(18,4)) AS sales
  FROM fact_internet_sales LEFT JOIN dim_product USING (ProductKey) GROUP BY 1
), ranked AS (
  SELECT row_number() OVER best AS sales_rank, name, sales, sum(coalesce(sales, 0)) OVER best AS running
  FROM product WINDOW best AS (ORDER BY sales DESC NULLS LAST, name ASC NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT sales_rank, name AS english_product_name, sales::DOUBLE AS total_sales, running::DOUBLE AS running_sales,
  100 * running::DOUBLE / nullif((SELECT sum(sales) FROM product)::DOUBLE, 0) AS running_share_pct
FROM ranked ORDER BY 1
