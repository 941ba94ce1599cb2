SELECT
    model,
    unnest([1, 0, 1, 0]) AS label,
    unnest([1, 1, 0, 0]) AS prediction,
    unnest([tp, fp, fn, tn]) AS row_count
FROM {{binary_metrics}}
