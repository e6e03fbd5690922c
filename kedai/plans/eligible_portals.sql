-- Downloadable brand portals with platform, account and merchant label.
WITH p AS (
    SELECT *, CASE WHEN coalesce(lower(portal) LIKE '%shopee%', false) THEN 'shopee' ELSE 'grab' END AS platform
    FROM portals WHERE NOT coalesce(lower(notes) LIKE '%restricted%', false)
)
SELECT source_row, portal, platform, 'portal_' || lower(trim(portal)) AS account,
       CASE WHEN merchant_name IS NULL OR trim(merchant_name) = '' THEN trim(portal) ELSE trim(merchant_name) END AS merchant
FROM p WHERE platform <> 'shopee' OR coalesce(lower(trim(role)) = 'owner', false)
