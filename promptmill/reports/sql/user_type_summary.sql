SELECT
    profile.user_type,
    profile.is_premium_user,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) / sum(count(DISTINCT user_id)) OVER () AS user_share,
    count(*) AS prompts,
    count(*) / sum(count(*)) OVER () AS prompt_share,
    count(DISTINCT session_id) AS sessions,
    avg(is_successful) AS success_rate
FROM placed JOIN users AS profile USING (user_id)
GROUP BY profile.user_type, profile.is_premium_user
