SELECT
    prompt_id, word_count, char_count, has_question, question_count,
    has_code_keywords, is_help_request, is_creative_request
FROM featured
