-- The ten Shopee money columns as whole rupiah.
CREATE OR REPLACE MACRO money_text(x) AS regexp_replace(x, '[^0-9.,-]', '', 'g');
CREATE OR REPLACE MACRO last_pos(s, ch) AS CASE WHEN strpos(s, ch) > 0 THEN length(s) - strpos(reverse(s), ch) + 1 ELSE 0 END;
CREATE OR REPLACE MACRO money_number(s) AS
    CASE WHEN contains(s, '.') AND contains(s, ',') THEN
             CASE WHEN last_pos(s, '.') > last_pos(s, ',') THEN replace(split_part(s, '.', 1), ',', '')
                  ELSE replace(split_part(s, ',', 1), '.', '') END
         WHEN contains(s, '.') OR contains(s, ',') THEN
             CASE WHEN length(s) - last_pos(s, CASE WHEN contains(s, '.') THEN '.' ELSE ',' END) = 3
                  THEN replace(replace(s, '.', ''), ',', '')
                  ELSE replace(s, ',', '.') END
         ELSE s END;
CREATE OR REPLACE MACRO clean_money(x) AS
    CASE WHEN money_text(x) IS NULL OR money_text(x) IN ('', '-') THEN 0
         ELSE coalesce(TRY_CAST(trunc(TRY_CAST(money_number(money_text(x)) AS DECIMAL(38, 6))) AS BIGINT), 0) END;
SELECT source_file, source_row, clean_money(food_original_price) AS food_original_price, clean_money(item_discounts) AS item_discounts, clean_money(flash_sale_discount) AS flash_sale_discount, clean_money(surcharge_fee) AS surcharge_fee, clean_money(merchant_voucher_subsidy) AS merchant_voucher_subsidy, clean_money(platform_flash_sale_subsidy) AS platform_flash_sale_subsidy, clean_money(food_voucher_subsidy) AS food_voucher_subsidy, clean_money(food_direct_discount) AS food_direct_discount, clean_money(transaction_amount) AS transaction_amount, clean_money(checkout_murah_price) AS checkout_murah_price
FROM shopee_orders
