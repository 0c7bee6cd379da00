SELECT
    CASE
        WHEN delay IS NULL THEN 'no timestamp' WHEN delay < 0 THEN 'before its timestamp'
        WHEN delay > 10080 THEN 'later than any band' ELSE 'within band'
    END AS arrival,
    up_to_minutes,
    count(*) AS deliveries,
    avg(if(completion_status = 'Success', 1, 0)) AS success_rate,
    count(*) / sum(count(*)) OVER () AS delivery_share,
    CASE WHEN up_to_minutes IS NOT NULL THEN
        sum(count(*)) OVER (ORDER BY up_to_minutes) / sum(count(*)) OVER ()
    END AS covered_share
FROM (
    SELECT
        *,
        (epoch_us(received_at) - epoch_us(timestamp)) / 6e7 AS delay,
        [n FOR n IN [1, 5, 15, 60, 120, 360, 1440, 10080] IF delay BETWEEN 0 AND n][1]
            AS up_to_minutes
    FROM prompt_feed
)
GROUP BY arrival, up_to_minutes
