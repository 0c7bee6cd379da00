SELECT
    prompt_type, has_code_keywords, is_help_request, is_creative_request, has_question,
    count(*) AS prompts,
    avg(word_count) AS avg_words,
    avg(is_successful) AS success_rate,
    avg(feedback_rating) AS avg_rating,
    avg(engagement_score) AS avg_engagement
FROM featured
GROUP BY ALL
