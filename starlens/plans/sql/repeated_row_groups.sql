-- Fact rows stored more than once, compared on every column (NULLs equal).
SELECT SalesOrderNumber AS sales_order_number, SalesOrderLineNumber AS sales_order_line_number,
       RevisionNumber AS revision_number, occurrences
FROM (SELECT *, count(*) AS occurrences FROM fact_internet_sales GROUP BY ALL)
WHERE occurrences > 1
