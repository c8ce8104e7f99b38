-- Column and row counts of the seven tables as read.
SELECT 'fact_internet_sales' AS table_name, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'fact_internet_sales') AS column_count, (SELECT count(*) FROM fact_internet_sales) AS row_count
UNION ALL SELECT 'dim_product', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product'), (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_product_subcategory', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product_subcategory'), (SELECT count(*) FROM dim_product_subcategory)
UNION ALL SELECT 'dim_product_category', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_product_category'), (SELECT count(*) FROM dim_product_category)
UNION ALL SELECT 'dim_customer', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_customer'), (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_sales_territory', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_sales_territory'), (SELECT count(*) FROM dim_sales_territory)
UNION ALL SELECT 'dim_date', (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dim_date'), (SELECT count(*) FROM dim_date)
