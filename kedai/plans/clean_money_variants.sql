-- Insights net sales and transaction counts in digits mode.
SELECT source_file, source_row,
       coalesce(try_cast(trim(replace(replace(net_sales_rp, '.', ''), ',', '')) AS BIGINT), 0) AS net_sales,
       coalesce(try_cast(trim(replace(replace(number_of_transactions, '.', ''), ',', '')) AS BIGINT), 0) AS transactions
FROM grab_insights
