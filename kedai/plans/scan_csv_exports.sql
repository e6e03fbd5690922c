-- Landed files where a required column is null on every row, with the sorted missing names.
WITH f AS (
    SELECT source_file, bool_or(category IS NOT NULL) AS k, bool_or(created_on IS NOT NULL) AS c,
           bool_or(long_order_id IS NOT NULL) AS l, bool_or(net_sales IS NOT NULL) AS n
    FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed') GROUP BY 1
), m AS (
    SELECT source_file, list_filter([CASE WHEN NOT k THEN 'category' END, CASE WHEN NOT c THEN 'created_on' END,
                                     CASE WHEN NOT l THEN 'long_order_id' END, CASE WHEN NOT n THEN 'net_sales' END],
                                    lambda x: x IS NOT NULL) AS missing
    FROM f
)
SELECT source_file, missing FROM m WHERE len(missing) > 0
