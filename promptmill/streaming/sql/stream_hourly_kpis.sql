-- log: on_time_deliveries
SELECT
    date_trunc('hour', timestamp) AS hour_start,
    prompt_version,
    count(*) AS prompts,
    avg(is_successful) AS success_rate,
    sum(is_slow_response)::BIGINT AS slow_responses,
    avg(response_time) AS avg_response_time,
    avg(given_rating) AS avg_given_rating
FROM featured
GROUP BY hour_start, prompt_version
