WITH f AS (
  SELECT *, row_number() OVER () AS i FROM fact_internet_sales
), source AS (
  SELECT ProductKey, OrderDate, arg_max(TotalProductCost / OrderQuantity,
    {'a': SalesOrderNumber, 'b': SalesOrderLineNumber, 'c': RevisionNumber}) AS unit_cost
  FROM f WHERE TotalProductCost IS NOT NULL AND OrderQuantity <> 0 AND ProductKey IS NOT NULL GROUP BY 1, 2
), gap AS (
  SELECT i, arg_max(unit_cost, source.OrderDate) AS unit_cost
  FROM f JOIN source ON f.ProductKey = source.ProductKey AND source.OrderDate < f.OrderDate
  WHERE TotalProductCost IS NULL GROUP BY 1
)
SELECT SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
  RevisionNumber AS revision_number, coalesce(TotalProductCost, OrderQuantity * unit_cost) AS total_product_cost,
  TotalProductCost IS NULL AND unit_cost IS NOT NULL AS cost_filled,
  SalesAmount - coalesce(TotalProductCost, OrderQuantity * unit_cost) AS profit_margin
FROM f LEFT JOIN gap USING (i)
