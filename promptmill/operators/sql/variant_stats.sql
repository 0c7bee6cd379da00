SELECT
    prompt_version,
    count(*) AS prompts,
    round_even(avg(feedback_rating) * 1000, 0) / 1000 AS avg_rating,
    round_even(avg(is_successful::DOUBLE) * 1000, 0) / 1000 AS success_rate,
    round_even(avg(response_time) * 1000, 0) / 1000 AS avg_response_time,
    round_even(sum(engagement_hundredths) * 10 / count(*), 0) / 1000 AS avg_engagement
FROM featured
WHERE prompt_version IN ('v1', 'v2')
GROUP BY prompt_version
