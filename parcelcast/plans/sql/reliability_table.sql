SELECT
    model,
    least(floor(probability * 10), 9)::INT AS bin_no,
    count(*) AS row_count,
    avg(probability) AS mean_probability,
    avg(label) AS on_time_share,
    avg((probability - label) ** 2) AS brier_score
FROM {{logged_predictions}}
GROUP BY model, bin_no
