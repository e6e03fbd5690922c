-- Calendar fields of each ledger row's creation time.
WITH p AS (SELECT source_file, source_row, coalesce(try_strptime(created_on, '%d %b %Y %I:%M %p'), try_strptime(created_on, '%Y-%m-%d %H:%M:%S'), try_strptime(created_on, '%Y-%m-%d at %H:%M')) AS t FROM grab_ledger)
SELECT source_file, source_row, CAST(t AS DATE) AS day, CAST(year(t) AS INTEGER) AS year,
       rpad(monthname(t), 9, ' ') AS month_name,
       CAST(isoyear(t) AS VARCHAR) || '-W' || lpad(CAST(week(t) AS VARCHAR), 2, '0') AS iso_week,
       CAST(date_trunc('month', t) AS DATE) AS month_start
FROM p
