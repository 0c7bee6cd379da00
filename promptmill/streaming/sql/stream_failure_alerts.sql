-- log: on_time_deliveries
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS prompts,
    sum(has_error)::BIGINT AS failures,
    failures / prompts AS failure_rate
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        has_error
    FROM featured
)
GROUP BY window_start
HAVING prompts >= 5 AND 2 * failures >= prompts
