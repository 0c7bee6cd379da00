SELECT
    user_segment, user_type, device_type, location,
    count(*) AS prompts,
    count(DISTINCT user_id) AS users,
    avg(is_successful) AS success_rate,
    avg(feedback_rating) AS avg_rating,
    avg(engagement_score) AS avg_engagement
FROM dashboard
GROUP BY CUBE (user_segment, user_type, device_type, location)
HAVING count(*) > 0
