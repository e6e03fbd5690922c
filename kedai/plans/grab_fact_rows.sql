-- Per staged Grab order: pass-through amounts and recomputed net sales, fees and revenue.
WITH gl AS (
    SELECT trim(long_order_id) AS k, * FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed') AND trim(long_order_id) IS NOT NULL AND trim(long_order_id) <> ''
), gr AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at, source_file COLLATE "C", source_row) AS rn_first,
              row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file COLLATE "C" DESC, source_row) AS rn_last
    FROM gl
), stg_grab AS (
    SELECT f.k AS long_order_id, f.transaction_id, f.store_id, f.merchant_id, f.merchant_name, f.store_name,
           f.category, l.status, coalesce(try_strptime(f.created_on, '%d %b %Y %I:%M %p'), try_strptime(f.created_on, '%Y-%m-%d %H:%M:%S')) AS created_on, coalesce(try_strptime(f.updated_on, '%d %b %Y %I:%M %p'), try_strptime(f.updated_on, '%Y-%m-%d %H:%M:%S')) AS updated_on,
           TRY_CAST(trim(f.amount) AS DECIMAL(15, 2)) AS amount, TRY_CAST(trim(f.discount_merchant_funded) AS DECIMAL(15, 2)) AS discount_merchant_funded,
           TRY_CAST(trim(f.delivery_fee_discount_merchant_funded) AS DECIMAL(15, 2)) AS delivery_fee_discount_merchant_funded,
           TRY_CAST(trim(f.net_sales) AS DECIMAL(15, 2)) AS net_sales, TRY_CAST(trim(f.marketing_success_fee) AS DECIMAL(15, 2)) AS marketing_success_fee,
           TRY_CAST(trim(f.order_commission) AS DECIMAL(15, 2)) AS order_commission, TRY_CAST(trim(l.total) AS DECIMAL(15, 2)) AS total, l.landed_at AS ingested_at
    FROM gr f JOIN gr l ON f.k = l.k AND f.rn_first = 1 AND l.rn_last = 1
)
SELECT long_order_id, amount AS gross_amount, discount_merchant_funded AS discounts,
       delivery_fee_discount_merchant_funded AS delivery_discount,
       CAST(coalesce(amount, 0) + coalesce(discount_merchant_funded, 0) + coalesce(delivery_fee_discount_merchant_funded, 0) AS DECIMAL(15, 2)) AS net_sales,
       order_commission AS commission, marketing_success_fee AS marketing_fee,
       CAST(abs(coalesce(order_commission, 0) + coalesce(marketing_success_fee, 0)) AS DECIMAL(15, 2)) AS ofd_fees,
       CAST(coalesce(amount, 0) + coalesce(discount_merchant_funded, 0) + coalesce(delivery_fee_discount_merchant_funded, 0)
            - abs(coalesce(order_commission, 0) + coalesce(marketing_success_fee, 0)) AS DECIMAL(15, 2)) AS revenue
FROM stg_grab
