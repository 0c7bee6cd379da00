WITH openers AS (
    SELECT DISTINCT ON (user_id, timestamp) user_id, timestamp, prompt_text_clean, is_successful
    FROM featured
    WHERE timestamp IS NOT NULL
    ORDER BY prompt_id, prompt_text_clean, has_error
),
reactions AS (
    SELECT
        failure.completion_status,
        (epoch_us(follow_up.timestamp) - epoch_us(failure.timestamp)) / 1e6 AS wait,
        CASE
            WHEN wait IS NULL OR wait > 1800 THEN 'abandoned'
            WHEN nullif(failure.prompt_text_clean, '') = follow_up.prompt_text_clean THEN 'retried'
            ELSE 'moved on'
        END AS reaction,
        follow_up.is_successful
    FROM featured AS failure
    ASOF LEFT JOIN openers AS follow_up
        ON failure.user_id = follow_up.user_id AND failure.timestamp < follow_up.timestamp
    WHERE failure.has_error = 1 AND failure.user_id IS NOT NULL AND failure.timestamp IS NOT NULL
)
SELECT
    completion_status,
    count(*) AS failures,
    count(*) FILTER (reaction = 'abandoned') AS abandoned,
    count(*) FILTER (reaction = 'retried') AS retried,
    count(*) FILTER (reaction = 'moved on') AS moved_on,
    count(*) FILTER (reaction = 'retried' AND is_successful = 1) AS recovered,
    avg(wait) FILTER (reaction = 'retried') AS avg_retry_seconds
FROM reactions
GROUP BY completion_status
