SELECT
    week.day_of_week,
    week.hour,
    dayname(DATE '2024-01-01' + week.day_of_week) AS day_name,
    CASE
        WHEN week.hour < 6 THEN 'Night' WHEN week.hour < 12 THEN 'Morning'
        WHEN week.hour < 18 THEN 'Afternoon' WHEN week.hour < 22 THEN 'Evening' ELSE 'Late Night'
    END AS time_period,
    week.day_of_week >= 5 AS is_weekend,
    week.hour BETWEEN 9 AND 17 AS is_business_hours,
    count(timestamp) AS prompts,
    count(DISTINCT user_id) AS active_users,
    count(timestamp) / (SELECT nullif(count(timestamp), 0) FROM log) AS prompt_share,
    avg(is_successful) AS success_rate
FROM (SELECT (range // 24)::INT AS day_of_week, (range % 24)::INT AS hour FROM range(168)) AS week
LEFT JOIN featured USING (day_of_week, hour)
GROUP BY week.day_of_week, week.hour
