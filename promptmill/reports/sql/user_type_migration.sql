WITH months AS (
    SELECT
        user_id,
        date_trunc('month', timestamp)::DATE AS month_start,
        CASE
            WHEN count(*) >= 10 THEN 'Power User'
            WHEN count(*) >= 3 THEN 'Regular User' ELSE 'Casual User'
        END AS kind
    FROM log
    WHERE user_id IS NOT NULL AND prompt_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT
        month_start,
        coalesce(earlier.kind, 'Inactive') AS from_type,
        coalesce(months.kind, 'Inactive') AS to_type,
        count(*) AS users
    FROM months
    FULL JOIN (
        SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, kind FROM months
    ) AS earlier USING (user_id, month_start)
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY month_start, from_type) AS share_of_from_type
FROM moves SEMI JOIN months USING (month_start)
