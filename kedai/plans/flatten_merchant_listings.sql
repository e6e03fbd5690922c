-- Listed merchants of Shopee merchant-list pages with error code 0.
WITH p AS (
    SELECT page_id, try_cast(json_extract(body, '$.errorCode') AS BIGINT) AS code,
           json_extract(body, '$.data.selectMerchant.merchantList') AS lst
    FROM api_pages WHERE source = 'shopee_merchant_list'
), e AS (
    SELECT page_id, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS idx, lst FROM p
    WHERE code = 0 AND json_type(lst) = 'ARRAY'
)
SELECT page_id, CAST(idx AS INTEGER) AS idx,
       try_cast(json_extract(lst, '$[' || idx || '].merchantId') AS BIGINT) AS merchant_id,
       json_extract_string(lst, '$[' || idx || '].merchantName') AS merchant_name,
       try_cast(json_extract(lst, '$[' || idx || '].isActive') AS BOOLEAN) AS is_active
FROM e
