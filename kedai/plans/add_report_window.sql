-- Report windows each manifest row's run date would download.
WITH m AS (SELECT key, fetched_at, CAST(fetched_at AS DATE) AS t, CAST(isodow(CAST(fetched_at AS DATE)) - 1 AS INTEGER) AS wd FROM manifest)
SELECT key, fetched_at, 'last_week' AS preset, t - wd - 7 AS start_date, t - wd - 1 AS end_date FROM m
UNION ALL SELECT key, fetched_at, 'monday_to_monday', t - wd - 7, t - wd FROM m
UNION ALL SELECT key, fetched_at, 'last_7_days', t - 6, t FROM m
UNION ALL SELECT key, fetched_at, 'last_3_months', CAST(date_trunc('month', t) - INTERVAL 3 MONTH AS DATE),
                 CAST(date_trunc('month', t) - INTERVAL 1 DAY AS DATE) FROM m
