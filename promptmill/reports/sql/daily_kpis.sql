SELECT
    date,
    count(*) AS prompts,
    count(DISTINCT user_id) AS active_users,
    avg(is_successful) AS success_rate,
    avg(feedback_rating) AS avg_rating,
    avg(is_high_rating) AS high_rating_share,
    avg(response_time) AS avg_response_time,
    avg(engagement_score) AS avg_engagement,
    avg(is_premium) AS premium_share
FROM featured
WHERE date IS NOT NULL
GROUP BY date
