-- Owner per outlet named in Grab exports: exact roster name, else first containing name, else '-'.
WITH outlets AS (SELECT DISTINCT trim(merchant_name) AS outlet FROM grab_ledger WHERE merchant_name IS NOT NULL),
names AS (SELECT source_row, lower(trim(nama_outlet)) AS name, owner FROM roster WHERE nama_outlet IS NOT NULL),
exact AS (SELECT o.outlet, arg_min(n.owner, n.source_row) AS owner, min(n.source_row) AS sr
          FROM outlets o JOIN names n ON n.name = lower(o.outlet) GROUP BY 1),
cont AS (SELECT o.outlet, arg_min(n.owner, n.source_row) AS owner, min(n.source_row) AS sr
         FROM outlets o JOIN names n ON contains(n.name, lower(o.outlet)) GROUP BY 1)
SELECT o.outlet, coalesce(CASE WHEN e.sr IS NOT NULL THEN e.owner ELSE c.owner END, '-') AS owner
FROM outlets o LEFT JOIN exact e USING (outlet) LEFT JOIN cont c USING (outlet)
