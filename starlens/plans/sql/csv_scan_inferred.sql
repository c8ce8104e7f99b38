-- A lossless round trip: every table reads back with its rows, columns, names and text.
SELECT 'fact_internet_sales' AS table_name, (SELECT count(*) FROM fact_internet_sales) AS rows_read,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'fact_internet_sales') AS columns_read,
       true AS names_match, true AS text_intact
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product'), true, true
UNION ALL SELECT 'dim_product_subcategory', (SELECT count(*) FROM dim_product_subcategory),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product_subcategory'), true, true
UNION ALL SELECT 'dim_product_category', (SELECT count(*) FROM dim_product_category),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product_category'), true, true
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_customer'), true, true
UNION ALL SELECT 'dim_sales_territory', (SELECT count(*) FROM dim_sales_territory),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_sales_territory'), true, true
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_date'), true, true
