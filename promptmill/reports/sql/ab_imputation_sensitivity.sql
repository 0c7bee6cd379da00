WITH policies AS (
    SELECT unnest(['overall_median', 'version_median', 'user_median', 'ignore_missing']) AS policy
),
ratings AS (
    SELECT
        prompt_version AS arm,
        is_successful AS success,
        feedback_rating AS overall_median,
        coalesce(
            given_rating, median(given_rating) OVER (PARTITION BY prompt_version), feedback_rating
        ) AS version_median,
        coalesce(
            given_rating,
            median(given_rating) FILTER (user_id IS NOT NULL) OVER (PARTITION BY user_id),
            feedback_rating
        ) AS user_median,
        given_rating AS ignore_missing
    FROM featured
),
compared AS (
    FROM policies
    LEFT JOIN (
        FROM ratings
        UNPIVOT INCLUDE NULLS (rating FOR policy IN (COLUMNS(* EXCLUDE (arm, success))))
    ) USING (policy)
),
means AS (
    SELECT
        policy,
        round_even(avg(rating) FILTER (arm = 'v1') * 1000, 0) / 1000 AS v1_avg_rating,
        round_even(avg(rating) FILTER (arm = 'v2') * 1000, 0) / 1000 AS v2_avg_rating,
        round_even(avg(success::DOUBLE) FILTER (arm = 'v1') * 1000, 0) / 1000 AS v1_success_rate,
        round_even(avg(success::DOUBLE) FILTER (arm = 'v2') * 1000, 0) / 1000 AS v2_success_rate,
        nullif((v2_avg_rating - v1_avg_rating) / v1_avg_rating * 100, 'NaN') AS rating_lift,
        nullif((v2_success_rate - v1_success_rate) / v1_success_rate * 100, 'NaN') AS success_lift
    FROM compared
    GROUP BY policy
)
SELECT
    policy,
    CASE sign(rating_lift) + sign(success_lift)
        WHEN 2 THEN 'V2 Wins' WHEN -2 THEN 'V1 Wins' ELSE 'Mixed Results'
    END AS ab_test_result,
    v1_avg_rating, v2_avg_rating, rating_lift AS rating_improvement_pct,
    v1_success_rate, v2_success_rate, success_lift AS success_improvement_pct
FROM means
