WITH gains AS (
    SELECT feature, count(gain) AS splits, coalesce(avg(gain), 0) AS mean_gain
    FROM saved_model_inputs
    LEFT JOIN (SELECT * FROM saved_model_nodes WHERE feature <> 'leaf') USING (feature)
    GROUP BY feature
),
shares AS (
    SELECT feature, splits, coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance
    FROM gains
)
SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS place
FROM shares
QUALIFY place <= 15
