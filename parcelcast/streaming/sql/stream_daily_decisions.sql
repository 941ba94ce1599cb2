SELECT
    submitted_at::DATE AS submitted_on,
    count(*) AS requests,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (decision = 1) AS on_time,
    count(*) FILTER (decision = 0) AS delayed,
    count(*) FILTER (band = 'high') AS band_high,
    count(*) FILTER (band = 'medium') AS band_medium,
    count(*) FILTER (band = 'low') AS band_low,
    avg(probability) AS mean_probability
FROM {{timed_answers}}
WHERE submitted_at IS NOT NULL
GROUP BY submitted_on
