-- Columns of the seven tables as stored, with Spark type names.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('fact_internet_sales', 'dim_product', 'dim_product_subcategory', 'dim_product_category',
                     'dim_customer', 'dim_sales_territory', 'dim_date')
ORDER BY table_name, ordinal
