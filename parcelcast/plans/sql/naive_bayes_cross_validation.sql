WITH per_trial AS (
    SELECT *, unnest(range(5))::INT AS trial
    FROM {{training_feature_values}}
    JOIN {{ordered_folds}} USING (id, label)
),
scalers AS (
    SELECT trial, feature, avg(cell) AS centre, nullif(stddev_pop(cell), 0) AS spread
    FROM per_trial
    WHERE fold <> trial
    GROUP BY ALL
),
scaled AS (
    SELECT *, coalesce((cell - centre) / spread, 0) AS z
    FROM per_trial
    JOIN scalers USING (trial, feature)
),
-- The largest variance of standardised features is 1, so 1e-9 is the whole smoothing term.
models AS (
    SELECT trial, feature, label AS class, count(*) AS size, avg(z) AS mean, var_pop(z) + 1e-9 AS variance
    FROM scaled
    WHERE fold <> trial
    GROUP BY ALL
),
weights AS (
    SELECT fold, id, label, class, ln(size) - sum(ln(variance) + pow(z - mean, 2) / variance) / 2 AS log_weight
    FROM scaled
    JOIN models USING (trial, feature)
    WHERE fold = trial
    GROUP BY fold, id, label, class, size
),
folds AS (
    SELECT fold, count(*) AS row_count, count(*) FILTER (label = prediction) AS correct
    FROM (SELECT fold, id, label, arg_max(class, log_weight) AS prediction FROM weights GROUP BY ALL)
    GROUP BY fold
)
SELECT
    *,
    correct / row_count AS accuracy,
    avg(correct / row_count) OVER () AS mean_accuracy,
    stddev_pop(correct / row_count) OVER () AS std_accuracy
FROM folds
