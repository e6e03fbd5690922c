-- Custom output label per roster outlet and branch.
WITH l AS (
    SELECT source_row,
           'BASELINE_CUSTOM_' || translate(trim(coalesce(nama_outlet, '')), ' /\|', '____') || '_'
                              || translate(trim(coalesce(cabang, '')), ' /\|', '____') AS label
    FROM roster
)
SELECT source_row, CASE WHEN length(label) > 50 THEN 'BASELINE_CUSTOM_MULTIPLE_OUTLETS' ELSE label END AS label FROM l
