SELECT
    prompt_id, user_id, timestamp, user_position, time_diff_minutes,
    is_new_session, session_number, session_id
FROM placed
