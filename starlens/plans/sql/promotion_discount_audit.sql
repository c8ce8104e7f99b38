SELECT * FROM (
  SELECT SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
    RevisionNumber AS revision_number, f.PromotionKey AS promotion_key,
    EnglishPromotionName AS english_promotion_name, DiscountAmount AS discount_amount,
    CASE WHEN p.PromotionKey IS NULL THEN 'unknown'
      WHEN OrderDate::DATE < StartDate::DATE OR OrderDate::DATE > EndDate::DATE THEN 'not running'
      WHEN UnitPriceDiscountPct > DiscountPct + 0.00001 THEN 'excess rate' END AS fault
  FROM fact_internet_sales f LEFT JOIN dim_promotion p ON p.PromotionKey = f.PromotionKey
  WHERE UnitPriceDiscountPct > 0
) WHERE fault IS NOT NULL
