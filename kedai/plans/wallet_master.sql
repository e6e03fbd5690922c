-- Wallet rows of eligible brand portals, each sheet's money columns as whole rupiah.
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
WITH eligible AS (
    SELECT source_row, portal, 'portal_' || lower(trim(portal)) || '_' AS prefix FROM portals
    WHERE NOT coalesce(lower(notes) LIKE '%restricted%', false)
      AND (NOT coalesce(lower(portal) LIKE '%shopee%', false) OR coalesce(lower(trim(role)) = 'owner', false))
), owners AS (
    SELECT f.source_file, arg_min(e.portal, e.source_row) AS portal
    FROM (SELECT DISTINCT source_file FROM wallet_rows) f JOIN eligible e ON starts_with(f.source_file, e.prefix)
    GROUP BY 1
)
SELECT o.portal, w.sheet, w.source_file, w.source_row, w.order_id,
       CASE WHEN w.sheet = 'Overall' THEN clean_money(w.amount) END AS amount,
       CASE WHEN w.sheet = 'Order_Payment_Details' THEN clean_money(w.order_amount) END AS order_amount,
       CASE WHEN w.sheet = 'Order_Payment_Details' THEN clean_money(w.commission) END AS commission,
       CASE WHEN w.sheet = 'Order_Payment_Details' THEN clean_money(w.net_income) END AS net_income,
       CASE WHEN w.sheet = 'Adjustment' THEN clean_money(w.wallet_adjustment_amount) END AS wallet_adjustment_amount,
       CASE WHEN w.sheet = 'Ads_Deduction' THEN clean_money(w.ads_bill_amount) END AS ads_bill_amount,
       CASE WHEN w.sheet = 'Ads_Deduction' THEN clean_money(w.actual_ads_deduction_amount) END AS actual_ads_deduction_amount
FROM wallet_rows w JOIN owners o USING (source_file)
WHERE w.sheet <> 'Order_Payment_Details' OR coalesce(regexp_full_match(trim(w.order_id), '[A-Za-z0-9-]+'), false)
