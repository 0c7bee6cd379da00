SELECT
    user_id,
    prompt_count,
    CASE
        WHEN prompt_count >= 10 THEN 'Power User'
        WHEN prompt_count >= 3 THEN 'Regular User' ELSE 'Casual User'
    END AS user_type,
    CASE
        WHEN initial_count >= 10 THEN 'Power User'
        WHEN initial_count >= 3 THEN 'Regular User' WHEN was_known THEN 'Casual User'
    END AS initial_user_type,
    last_seen
FROM (
    SELECT
        user_id,
        count(DISTINCT prompt_id) AS prompt_count,
        count(DISTINCT prompt_id) FILTER (delivery_id IS NULL) AS initial_count,
        bool_or(delivery_id IS NULL) AS was_known,
        max(timestamp) AS last_seen
    FROM (FROM prompt_logs UNION ALL BY NAME FROM prompt_feed)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
