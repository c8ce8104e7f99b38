-- Volume, revenue and profit per (promotion, unit-price discount).
SELECT PromotionKey AS promotion_key, UnitPriceDiscountPct AS unit_price_discount_pct,
       count(*) AS sale_count, CAST(SUM(OrderQuantity) AS BIGINT) AS order_quantity,
       CAST(SUM(CAST(ExtendedAmount AS DECIMAL(18,4))) AS DOUBLE) AS extended_amount,
       CAST(SUM(CAST(DiscountAmount AS DECIMAL(18,4))) AS DOUBLE) AS discount_amount,
       CAST(SUM(CAST(SalesAmount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(SalesAmount AS DECIMAL(18,4)) - CAST(TotalProductCost AS DECIMAL(18,4))) AS DOUBLE) AS profit_margin,
       CASE WHEN SUM(SalesAmount) IS NULL OR SUM(CAST(SalesAmount AS DECIMAL(18,4))) = 0 THEN NULL
            ELSE ROUND(100.0 * CAST(SUM(CAST(SalesAmount AS DECIMAL(18,4)) - CAST(TotalProductCost AS DECIMAL(18,4))) AS DOUBLE)
                       / CAST(SUM(CAST(SalesAmount AS DECIMAL(18,4))) AS DOUBLE), 2) END AS margin_pct
FROM fact_internet_sales
GROUP BY 1, 2
ORDER BY promotion_key NULLS LAST, unit_price_discount_pct NULLS LAST
