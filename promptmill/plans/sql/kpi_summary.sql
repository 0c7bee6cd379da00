SELECT
    count(*) AS total_records,
    53 AS column_count,
    count(DISTINCT user_id) AS unique_users,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) FILTER (is_version_v1 = 1) AS v1_prompts,
    count(*) FILTER (is_version_v2 = 1) AS v2_prompts,
    any_value(ab_test_result) AS winner,
    avg(is_successful) AS success_rate,
    avg(feedback_rating) AS avg_rating,
    avg(is_high_rating) AS high_rating_share,
    avg(is_power_user) AS power_user_share,
    avg(is_premium) AS premium_share,
    (
        SELECT hour FROM dashboard WHERE hour IS NOT NULL
        GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1
    ) AS peak_hour,
    (
        SELECT day_name FROM dashboard GROUP BY day_name ORDER BY count(*) DESC, day_name LIMIT 1
    ) AS busiest_day,
    avg(is_weekend::INTEGER) AS weekend_share
FROM dashboard
