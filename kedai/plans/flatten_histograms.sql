-- Buckets of every successful saved metric response: the first 'buckets' array found
-- depth-first (written order) in the first response element; null or zero keys skipped.
WITH RECURSIVE firsts AS (
    SELECT response_id, store_id, metric, range_from_ms, range_to_ms, fetched_at,
           json_extract(body, '$.responses[0]') AS e
    FROM histogram_responses
    WHERE try_cast(json_extract(body, '$.responses[0].status') AS INTEGER) = 200
), nodes(response_id, j, ord, name) AS (
    SELECT response_id, e, CAST([] AS INTEGER[]), CAST('' AS VARCHAR) FROM firsts
    UNION ALL
    SELECT n.response_id, c.child, list_append(n.ord, c.pos), c.name
    FROM nodes n,
         LATERAL (
             SELECT k.key AS name, json_extract(n.j, '$."' || k.key || '"') AS child, CAST(k.pos AS INTEGER) AS pos
             FROM (SELECT unnest(json_keys(n.j)) AS key, unnest(range(CAST(len(json_keys(n.j)) AS BIGINT))) AS pos) k
             WHERE json_type(n.j) = 'OBJECT'
             UNION ALL
             SELECT NULL, json_extract(n.j, '$[' || i || ']'), CAST(i AS INTEGER)
             FROM range(CAST(CASE WHEN json_type(n.j) = 'ARRAY' THEN json_array_length(n.j) ELSE 0 END AS BIGINT)) t(i)
         ) c
    WHERE json_type(c.child) IN ('OBJECT', 'ARRAY')
), bucket_arrays AS (
    SELECT response_id, arg_min(j, ord) AS buckets FROM nodes
    WHERE name = 'buckets' AND json_type(j) = 'ARRAY'
    GROUP BY response_id
), b AS (
    SELECT a.response_id, CAST(i AS INTEGER) AS idx, json_extract(a.buckets, '$[' || i || ']') AS bucket
    FROM bucket_arrays a, range(CAST(json_array_length(a.buckets) AS BIGINT)) t(i)
)
SELECT f.response_id, b.idx, f.store_id, f.metric,
       try_cast(json_extract_string(b.bucket, '$.key') AS BIGINT) AS key,
       CASE WHEN f.metric IN ('orders', 'cancellations')
                THEN try_cast(json_extract_string(b.bucket, '$.doc_count') AS DOUBLE)
                ELSE (SELECT try_cast(json_extract_string(json_extract(b.bucket, '$."' || k || '"'), '$.value') AS DOUBLE)
                      FROM (SELECT unnest(json_keys(b.bucket)) AS k, unnest(range(CAST(len(json_keys(b.bucket)) AS BIGINT))) AS p)
                      WHERE json_type(json_extract(b.bucket, '$."' || k || '"')) = 'OBJECT'
                        AND json_extract(json_extract(b.bucket, '$."' || k || '"'), '$.value') IS NOT NULL
                      ORDER BY p LIMIT 1) END AS value
FROM b JOIN firsts f USING (response_id)
WHERE coalesce(try_cast(json_extract_string(b.bucket, '$.key') AS BIGINT), 0) <> 0
  AND json_type(b.bucket) = 'OBJECT'
