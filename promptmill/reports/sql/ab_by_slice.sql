WITH compared AS (
    SELECT
        unnest(['user_segment', 'device_type', 'prompt_type', 'location']) AS dimension,
        unnest([user_segment, device_type, prompt_type, location]) AS slice_value,
        prompt_version AS arm,
        feedback_rating AS rating,
        is_successful AS success
    FROM featured
    WHERE prompt_version IN ('v1', 'v2')
),
means AS (
    SELECT
        dimension, slice_value,
        count(*) FILTER (arm = 'v1') AS v1_prompts,
        count(*) FILTER (arm = 'v2') AS v2_prompts,
        round_even(avg(rating) FILTER (arm = 'v1') * 1000, 0) / 1000 AS v1_avg_rating,
        round_even(avg(rating) FILTER (arm = 'v2') * 1000, 0) / 1000 AS v2_avg_rating,
        round_even(avg(success::DOUBLE) FILTER (arm = 'v1') * 1000, 0) / 1000 AS v1_success_rate,
        round_even(avg(success::DOUBLE) FILTER (arm = 'v2') * 1000, 0) / 1000 AS v2_success_rate,
        nullif((v2_avg_rating - v1_avg_rating) / v1_avg_rating * 100, 'NaN') AS rating_lift,
        nullif((v2_success_rate - v1_success_rate) / v1_success_rate * 100, 'NaN') AS success_lift
    FROM compared
    GROUP BY dimension, slice_value
)
SELECT
    dimension, slice_value, v1_prompts, v2_prompts,
    CASE sign(rating_lift) + sign(success_lift)
        WHEN 2 THEN 'V2 Wins' WHEN -2 THEN 'V1 Wins' ELSE 'Mixed Results'
    END AS ab_test_result,
    v1_avg_rating, v2_avg_rating, rating_lift AS rating_improvement_pct,
    v1_success_rate, v2_success_rate, success_lift AS success_improvement_pct
FROM means
