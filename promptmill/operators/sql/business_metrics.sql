SELECT
    prompt_id, is_successful, has_error, is_high_rating, is_low_rating,
    is_fast_response, is_slow_response, is_premium, is_version_v1, is_version_v2,
    sentiment_category, is_positive_sentiment, engagement_score
FROM featured
