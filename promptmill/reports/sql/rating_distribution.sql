SELECT
    prompt_version,
    feedback_rating,
    count(*) AS prompts,
    count(*) - count(given_rating) AS filled_prompts,
    count(*) / sum(count(*)) OVER (PARTITION BY prompt_version) AS share_of_version,
    avg(is_successful) AS success_rate
FROM featured
GROUP BY prompt_version, feedback_rating
