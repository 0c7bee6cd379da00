SELECT
    rank() OVER (ORDER BY timestamp) AS time_rank,
    prompt_id, user_id, timestamp, prompt_text, error_description, feedback_rating,
    completion_status, response_time, is_premium_user, prompt_version, sentiment_score,
    user_segment, prompt_type, device_type, location
FROM (
    SELECT
        prompt_id,
        timestamp,
        is_premium_user,
        round_even(COLUMNS(['feedback_rating', 'response_time', 'sentiment_score']) * 1000, 0)
            / 1000,
        coalesce(nullif(trim(COLUMNS([
            'user_id', 'prompt_text', 'error_description', 'completion_status', 'prompt_version',
            'user_segment', 'prompt_type', 'device_type', 'location'
        ]), characters), 'nan'), '')
    FROM (SELECT *, (FROM white_space) AS characters FROM logged)
)
