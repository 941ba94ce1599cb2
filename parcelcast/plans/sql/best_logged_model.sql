SELECT
    model,
    accuracy,
    precision,
    recall,
    f1,
    roc_auc,
    (row_number() OVER (ORDER BY round(roc_auc, 4) DESC, model))::INT AS place,
    place = 1 AS best
FROM {{binary_metrics}}
JOIN {{roc_auc}} USING (model)
WHERE roc_auc IS NOT NULL
