SELECT
    prompt_version,
    device_type,
    count(*) AS responses,
    quantile_cont(response_time, 0.5) AS p50,
    quantile_cont(response_time, 0.9) AS p90,
    quantile_cont(response_time, 0.99) AS p99,
    avg(is_fast_response) AS fast_share,
    avg(is_slow_response) AS slow_share
FROM featured
WHERE response_time IS NOT NULL
GROUP BY prompt_version, device_type
