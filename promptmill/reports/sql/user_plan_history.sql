WITH marked AS (
    SELECT
        *,
        row_number() OVER timeline AS position,
        (user_segment, is_premium_user)
            IS DISTINCT FROM lag((user_segment, is_premium_user)) OVER timeline AS changes_plan
    FROM log
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND user_segment IS NOT NULL
    WINDOW timeline AS (
        PARTITION BY user_id ORDER BY timestamp, prompt_id, user_segment, is_premium_user
    )
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (changes_plan) OVER (PARTITION BY user_id ORDER BY position)
            AS period_number
    FROM marked
)
SELECT
    user_id, period_number, user_segment, is_premium_user,
    min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY user_id ORDER BY period_number) AS valid_to,
    count(*) AS prompts
FROM numbered
GROUP BY user_id, period_number, user_segment, is_premium_user
