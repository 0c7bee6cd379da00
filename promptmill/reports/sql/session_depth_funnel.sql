SELECT
    least(step, 10)::INTEGER AS depth,
    count(DISTINCT session_id) AS sessions,
    count(*) AS prompts,
    avg(is_successful) AS success_rate,
    count(*) FILTER (step = steps) AS exits,
    count(*) FILTER (step = steps AND has_error = 1) AS exits_after_failure
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY session_id ORDER BY timestamp, prompt_id, is_successful)
            AS step,
        count(*) OVER (PARTITION BY session_id) AS steps
    FROM placed
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY depth
