SELECT
    session_type,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    sum(prompts_in_session)::BIGINT AS prompts,
    avg(session_duration_minutes) AS avg_duration_minutes,
    median(session_duration_minutes) AS median_duration_minutes,
    avg(avg_session_rating) AS avg_session_rating,
    avg(session_success_rate) AS avg_session_success_rate
FROM sessions
GROUP BY session_type
