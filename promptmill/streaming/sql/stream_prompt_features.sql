-- log: feed_with_stored_median
SELECT
    delivery_id, prompt_id, feedback_rating, date, hour, time_period, is_weekend, is_business_hours,
    word_count, char_count, has_question, question_count,
    has_code_keywords, is_help_request, is_creative_request,
    is_successful, is_high_rating, is_fast_response, sentiment_category, engagement_score
FROM featured
