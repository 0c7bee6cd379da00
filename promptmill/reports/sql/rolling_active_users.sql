WITH visits AS (
    SELECT DISTINCT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM featured
    WHERE user_id IS NOT NULL AND date IS NOT NULL
)
SELECT
    today.date,
    count(DISTINCT user_id) FILTER (visits.date = today.date) AS daily_users,
    count(DISTINCT user_id) FILTER (visits.date >= today.date - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_date = today.date) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT date FROM visits) AS today
JOIN visits ON visits.date BETWEEN today.date - 29 AND today.date
GROUP BY today.date
