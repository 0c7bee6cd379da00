WITH days AS (
    SELECT date, count(*) AS prompts, sum(has_error) AS failures
    FROM featured
    WHERE date IS NOT NULL
    GROUP BY date
)
SELECT
    today.date,
    today.prompts,
    today.failures / today.prompts AS failure_rate,
    sum(earlier.failures) / sum(earlier.prompts) AS baseline_rate,
    CASE WHEN baseline_rate NOT IN (0, 1) THEN
        (failure_rate - baseline_rate) / sqrt(baseline_rate * (1 - baseline_rate) / today.prompts)
    END AS z_score,
    coalesce(z_score > 3, false) AS is_anomaly
FROM days AS today
LEFT JOIN days AS earlier ON earlier.date BETWEEN today.date - 14 AND today.date - 1
GROUP BY today.date, today.prompts, today.failures
