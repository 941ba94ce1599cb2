-- Every measure value with its column's quartiles, and the side on which it passes a fence, if any.
WITH boxed AS (
    SELECT
        *,
        quantile_cont(observed, 0.25) OVER whole_column AS q1,
        quantile_cont(observed, 0.5) OVER whole_column AS median,
        quantile_cont(observed, 0.75) OVER whole_column AS q3
    FROM {{measure_values}}
    WINDOW whole_column AS (PARTITION BY column_name)
)
SELECT
    *,
    CASE
        WHEN observed < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN observed > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM boxed
