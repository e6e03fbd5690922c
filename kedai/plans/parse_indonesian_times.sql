-- Shopee completion times parsed, rewritten as 'yyyy-MM-dd at HH:mm' where they parse.
CREATE OR REPLACE MACRO english_months(x) AS regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(x, 'September', 'Sep', 'gi'), 'Februari', 'Feb', 'gi'), 'November', 'Nov', 'gi'), 'Desember', 'Dec', 'gi'), 'Januari', 'Jan', 'gi'), 'Agustus', 'Aug', 'gi'), 'Oktober', 'Oct', 'gi'), 'Maret', 'Mar', 'gi'), 'April', 'Apr', 'gi'), 'Juni', 'Jun', 'gi'), 'Juli', 'Jul', 'gi'), 'Sept', 'Sep', 'gi'), 'Mei', 'May', 'gi'), 'Jan', 'Jan', 'gi'), 'Feb', 'Feb', 'gi'), 'Mar', 'Mar', 'gi'), 'Apr', 'Apr', 'gi'), 'Jun', 'Jun', 'gi'), 'Jul', 'Jul', 'gi'), 'Ags', 'Aug', 'gi'), 'Agu', 'Aug', 'gi'), 'Agt', 'Aug', 'gi'), 'Sep', 'Sep', 'gi'), 'Okt', 'Oct', 'gi'), 'Nov', 'Nov', 'gi'), 'Des', 'Dec', 'gi');
CREATE OR REPLACE MACRO indonesian_time(x) AS coalesce(
    try_strptime(english_months(x), '%d %b %Y %H:%M'), try_strptime(english_months(x), '%d/%m/%Y %H:%M'),
    try_strptime(english_months(x), '%d-%m-%Y %H:%M'), try_strptime(english_months(x), '%Y-%m-%d %H:%M:%S'));
SELECT source_file, source_row, indonesian_time(complete_time) AS parsed,
       coalesce(strftime(indonesian_time(complete_time), '%Y-%m-%d at %H:%M'), complete_time) AS text
FROM shopee_orders
