WITH visits AS (
    SELECT
        user_id,
        date_trunc('week', timestamp)::DATE AS week,
        date_trunc('week', min(timestamp) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM log
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
