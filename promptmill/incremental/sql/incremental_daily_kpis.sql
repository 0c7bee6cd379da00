-- log: merged_log
SELECT
    date,
    count(*) AS prompts,
    count(DISTINCT user_id) AS active_users,
    sum(is_successful)::BIGINT AS successes,
    count(given_rating) AS rated_prompts,
    avg(given_rating) AS avg_given_rating,
    (SELECT count(*) FROM prompt_logs WHERE prompt_logs.timestamp::DATE = date) AS prompts_before
FROM featured
WHERE date IS NOT NULL
GROUP BY date
