-- The three ledger time columns parsed and rewritten as 'yyyy-MM-dd at HH:mm'.
WITH p AS (
    SELECT source_file, source_row, updated_on, created_on, transfer_date,
           coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S'), try_strptime(updated_on, '%Y-%m-%d at %H:%M')) AS u, coalesce(try_strptime(created_on, '%d %b %Y %I:%M %p'), try_strptime(created_on, '%Y-%m-%d %H:%M:%S'), try_strptime(created_on, '%Y-%m-%d at %H:%M')) AS c, coalesce(try_strptime(transfer_date, '%d %b %Y %I:%M %p'), try_strptime(transfer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(transfer_date, '%Y-%m-%d at %H:%M')) AS d
    FROM grab_ledger
)
SELECT source_file, source_row,
       u AS updated_on_ts, coalesce(strftime(u, '%Y-%m-%d at %H:%M'), updated_on) AS updated_on_text,
       c AS created_on_ts, coalesce(strftime(c, '%Y-%m-%d at %H:%M'), created_on) AS created_on_text,
       d AS transfer_date_ts, coalesce(strftime(d, '%Y-%m-%d at %H:%M'), transfer_date) AS transfer_date_text
FROM p
