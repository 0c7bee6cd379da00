SELECT
    prompt_id, user_id, timestamp, session_id,
    prompts_in_session, session_duration_minutes, session_type, avg_session_rating
FROM in_context
