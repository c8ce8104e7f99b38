-- One row per (order number, line): the row with the highest revision.
SELECT ProductKey AS product_key, OrderDateKey AS order_date_key, DueDateKey AS due_date_key,
       ShipDateKey AS ship_date_key, CustomerKey AS customer_key, PromotionKey AS promotion_key,
       CurrencyKey AS currency_key, SalesTerritoryKey AS sales_territory_key,
       SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
       RevisionNumber AS revision_number, OrderQuantity AS order_quantity, UnitPrice AS unit_price,
       ExtendedAmount AS extended_amount, UnitPriceDiscountPct AS unit_price_discount_pct,
       DiscountAmount AS discount_amount, ProductStandardCost AS product_standard_cost,
       TotalProductCost AS total_product_cost, SalesAmount AS sales_amount, TaxAmt AS tax_amt,
       Freight AS freight, CarrierTrackingNumber AS carrier_tracking_number,
       CustomerPONumber AS customer_p_o_number, OrderDate AS order_date, DueDate AS due_date, ShipDate AS ship_date
FROM (SELECT DISTINCT * FROM fact_internet_sales)
QUALIFY RevisionNumber = max(RevisionNumber) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber)
