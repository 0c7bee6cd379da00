-- log: on_time_deliveries
SELECT
    user_id, session_start, session_end, session_duration_minutes,
    prompts_in_session, session_success_rate, session_type
FROM sessions
