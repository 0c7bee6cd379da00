SELECT
    user_segment,
    row_number() OVER (PARTITION BY user_segment ORDER BY total DESC, user_id)::INT AS user_rank,
    user_id,
    prompts,
    total / 100 AS total_engagement
FROM (
    SELECT
        user_segment, user_id, count(*) AS prompts, coalesce(sum(engagement_hundredths), 0) AS total
    FROM featured
    WHERE user_id IS NOT NULL AND user_segment IS NOT NULL
    GROUP BY user_segment, user_id
)
QUALIFY user_rank <= 10
