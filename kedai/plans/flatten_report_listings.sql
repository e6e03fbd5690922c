-- Generated reports of Shopee report-list pages with error code 0; creation time in Jakarta (UTC+7).
WITH p AS (
    SELECT page_id, try_cast(json_extract(body, '$.errorCode') AS BIGINT) AS code,
           json_extract(body, '$.data.reportInfoList') AS lst
    FROM api_pages WHERE source = 'shopee_report_list'
), e AS (
    SELECT page_id, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS idx, lst FROM p
    WHERE code = 0 AND json_type(lst) = 'ARRAY'
)
SELECT page_id, try_cast(json_extract(lst, '$[' || idx || '].reportId') AS BIGINT) AS report_id,
       json_extract_string(lst, '$[' || idx || '].reportName') AS report_name,
       try_cast(json_extract(lst, '$[' || idx || '].reportStatus') AS INTEGER) AS report_status,
       make_timestamp(try_cast(json_extract(lst, '$[' || idx || '].createTime') AS BIGINT) * 1000000) + INTERVAL 7 HOUR AS created
FROM e
