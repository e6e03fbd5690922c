-- Ledger-shaped rows of saved Grab transaction pages: food orders not cancelled, with defaults.
WITH p AS (
    SELECT page_id, body FROM api_pages WHERE source = 'grab_transactions' AND json_type(body) = 'ARRAY'
), e AS (
    SELECT page_id, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS idx, body FROM p
), t AS (
    SELECT page_id, idx,
           json_extract_string(body, '$[' || idx || '].transaction_id') AS transaction_id,
           json_extract_string(body, '$[' || idx || '].long_order_id') AS long_order_id,
           json_extract_string(body, '$[' || idx || '].transaction_type') AS ttype,
           json_extract_string(body, '$[' || idx || '].transaction_category') AS cat,
           json_extract_string(body, '$[' || idx || '].transaction_status') AS st,
           json_extract_string(body, '$[' || idx || '].created_at') AS created_at,
           json_extract_string(body, '$[' || idx || '].updated_at') AS updated_at,
           try_cast(json_extract(body, '$[' || idx || '].net_total') AS DOUBLE) AS net_total
    FROM e
)
SELECT page_id, CAST(idx AS INTEGER) AS idx,
       strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ'), '%d %b %Y %I:%M %p') AS created_on,
       strftime(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ'), '%d %b %Y %I:%M %p') AS updated_on,
       coalesce(long_order_id, 'DUMMY-' || transaction_id) AS long_order_id,
       upper(substr(coalesce(cat, 'Payment'), 1, 1)) || lower(substr(coalesce(cat, 'Payment'), 2)) AS category,
       upper(substr(coalesce(st, 'Settled'), 1, 1)) || lower(substr(coalesce(st, 'Settled'), 2)) AS status,
       coalesce(net_total, 0) AS net_sales
FROM t
WHERE lower(ttype) IN ('grabfood', 'grabfood for one') AND coalesce(st <> 'canceled', true)
