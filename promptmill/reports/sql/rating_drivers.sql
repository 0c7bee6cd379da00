SELECT
    CASE
        WHEN response_time IS NULL THEN 'Unknown' WHEN response_time <= 3 THEN 'Fast'
        WHEN response_time > 10 THEN 'Slow' ELSE 'Medium'
    END AS speed_band,
    sentiment_category,
    is_successful,
    count(*) AS prompts,
    count(given_rating) AS rated_prompts,
    avg(feedback_rating) AS avg_rating,
    avg(is_high_rating) AS high_rating_share,
    avg(is_low_rating) AS low_rating_share
FROM featured
GROUP BY ALL
