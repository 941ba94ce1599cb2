WITH per_fold AS (
    SELECT model, fold, avg((label = prediction)::INT) AS accuracy
    FROM {{logged_predictions}}
    WHERE fold IS NOT NULL
    GROUP BY model, fold
)
SELECT
    model,
    count(*) AS folds,
    avg(accuracy) AS mean_accuracy,
    stddev_pop(accuracy) AS std_accuracy,
    (row_number() OVER (ORDER BY round(avg(accuracy), 4) DESC, model))::INT AS place
FROM per_fold
GROUP BY model
