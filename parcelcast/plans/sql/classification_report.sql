WITH per_class AS (
    SELECT
        model,
        class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{logged_predictions}})
    GROUP BY model, class
)
SELECT * FROM per_class
UNION ALL
SELECT model, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class
GROUP BY model
UNION ALL
SELECT
    model,
    'weighted_avg',
    sum(precision * support) / sum(support),
    sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support),
    sum(support)::BIGINT
FROM per_class
GROUP BY model
UNION ALL
SELECT model, 'accuracy', accuracy, accuracy, accuracy, tp + fp + fn + tn
FROM {{binary_metrics}}
