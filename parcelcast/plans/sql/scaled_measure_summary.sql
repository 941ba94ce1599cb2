SELECT
    column_name,
    count(cell) AS row_count,
    avg(cell) AS mean,
    stddev_samp(cell) AS std,
    min(cell) AS min_value,
    quantile_cont(cell, 0.25) AS q1,
    quantile_cont(cell, 0.5) AS median,
    quantile_cont(cell, 0.75) AS q3,
    max(cell) AS max_value
FROM {{standard_scale}}
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY column_name
