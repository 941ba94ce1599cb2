WITH cells AS {{training_feature_values}}
SELECT
    label,
    feature,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior,
    avg(cell) AS mean,
    var_pop(cell) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(cell) AS v FROM cells GROUP BY feature)) AS variance
FROM cells
GROUP BY label, feature
