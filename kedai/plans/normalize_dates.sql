-- Insights dates as ISO text; rows matching no form are rejected.
WITH d AS (
    SELECT source_file, source_row,
           coalesce(try_strptime(trim(date), '%d-%m-%Y'), try_strptime(trim(date), '%Y-%m-%d'),
                    try_strptime(trim(date), '%d/%m/%Y'), try_strptime(trim(date), '%Y/%m/%d')) AS p
    FROM grab_insights
)
SELECT source_file, source_row, strftime(p, '%Y-%m-%d') AS iso, p IS NULL AS rejected FROM d
