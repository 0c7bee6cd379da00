SELECT
    row_number() OVER (ORDER BY count(*) DESC, prompt_text_clean)::INTEGER AS prompt_rank,
    prompt_text_clean,
    count(*) AS prompts,
    count(DISTINCT user_id) AS users,
    avg(feedback_rating) AS avg_rating,
    avg(is_successful) AS success_rate,
    avg(is_successful) FILTER (prompt_version = 'v1') AS v1_success_rate,
    avg(is_successful) FILTER (prompt_version = 'v2') AS v2_success_rate
FROM featured
WHERE prompt_text_clean <> ''
GROUP BY prompt_text_clean
QUALIFY prompt_rank <= 100
