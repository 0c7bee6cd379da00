SELECT
    prompt_id, user_id, timestamp, date, user_segment, prompt_version, is_premium_user,
    feedback_rating, response_time, completion_status,
    hour, day_of_week, day_name, month, month_name, time_period, is_weekend, is_business_hours,
    word_count, char_count, has_question, question_count,
    has_code_keywords, is_help_request, is_creative_request,
    sentiment_score
FROM dashboard
