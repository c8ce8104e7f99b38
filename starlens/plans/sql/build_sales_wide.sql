-- Every sale with its product, hierarchy, customer, order date and territory attributes.
SELECT s.ProductKey AS product_key, s.OrderDateKey AS order_date_key, s.DueDateKey AS due_date_key,
       s.ShipDateKey AS ship_date_key, s.CustomerKey AS customer_key, s.PromotionKey AS promotion_key,
       s.CurrencyKey AS currency_key, s.SalesTerritoryKey AS sales_territory_key,
       s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       s.RevisionNumber AS revision_number, s.OrderQuantity AS order_quantity, s.UnitPrice AS unit_price,
       s.ExtendedAmount AS extended_amount, s.UnitPriceDiscountPct AS unit_price_discount_pct,
       s.DiscountAmount AS discount_amount, s.ProductStandardCost AS product_standard_cost,
       s.TotalProductCost AS total_product_cost, s.SalesAmount AS sales_amount, s.TaxAmt AS tax_amt,
       s.Freight AS freight, s.CarrierTrackingNumber AS carrier_tracking_number,
       s.CustomerPONumber AS customer_p_o_number, s.OrderDate AS order_date, s.DueDate AS due_date,
       s.ShipDate AS ship_date,
       p.EnglishProductName AS english_product_name, p.ProductSubcategoryKey AS product_subcategory_key,
       sc.EnglishProductSubcategoryName AS english_product_subcategory_name,
       sc.ProductCategoryKey AS product_category_key, c.EnglishProductCategoryName AS english_product_category_name,
       cu.YearlyIncome AS yearly_income, cu.EnglishOccupation AS english_occupation,
       d.CalendarYear AS calendar_year, d.MonthNumberOfYear AS month_number_of_year,
       t.SalesTerritoryRegion AS sales_territory_region, t.SalesTerritoryCountry AS sales_territory_country,
       t.SalesTerritoryGroup AS sales_territory_group
FROM fact_internet_sales s
LEFT JOIN (SELECT DISTINCT ProductKey, EnglishProductName, ProductSubcategoryKey FROM dim_product) p ON s.ProductKey = p.ProductKey
LEFT JOIN (SELECT DISTINCT ProductSubcategoryKey, EnglishProductSubcategoryName, ProductCategoryKey FROM dim_product_subcategory) sc
  ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
  ON sc.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN (SELECT DISTINCT CustomerKey, YearlyIncome, EnglishOccupation FROM dim_customer) cu ON s.CustomerKey = cu.CustomerKey
LEFT JOIN (SELECT DISTINCT DateKey, CalendarYear, MonthNumberOfYear FROM dim_date) d ON s.OrderDateKey = d.DateKey
LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryRegion, SalesTerritoryCountry, SalesTerritoryGroup FROM dim_sales_territory) t
  ON s.SalesTerritoryKey = t.SalesTerritoryKey
