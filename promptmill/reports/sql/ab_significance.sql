WITH measurements AS (
    UNPIVOT (
        SELECT
            user_id, prompt_version AS arm,
            feedback_rating, response_time, is_successful::DOUBLE AS is_successful, engagement_score
        FROM featured
        WHERE user_id IS NOT NULL AND prompt_version IN ('v1', 'v2')
    ) ON COLUMNS(* EXCLUDE (user_id, arm)) INTO NAME metric VALUE value
),
residuals AS (
    SELECT
        *,
        if(arm = 'v2', 1, -1) * (value - avg(value) OVER in_arm) / count(*) OVER in_arm AS residual
    FROM measurements
    WINDOW in_arm AS (PARTITION BY metric, arm)
),
errors AS (
    SELECT metric, sqrt(sum(total * total)) AS error
    FROM (SELECT metric, sum(residual) AS total FROM residuals GROUP BY metric, user_id)
    GROUP BY metric
)
SELECT
    metric,
    count(*) FILTER (arm = 'v1') AS v1_prompts,
    count(*) FILTER (arm = 'v2') AS v2_prompts,
    avg(value) FILTER (arm = 'v1') AS v1_mean,
    avg(value) FILTER (arm = 'v2') AS v2_mean,
    v2_mean - v1_mean AS difference,
    if(difference IS NULL, NULL, any_value(error)) AS std_error,
    difference - 1.96 * std_error AS ci_low,
    difference + 1.96 * std_error AS ci_high,
    coalesce(ci_low > 0 OR ci_high < 0, false) AS is_significant
FROM (
    SELECT
        unnest(['feedback_rating', 'response_time', 'is_successful', 'engagement_score']) AS metric
)
LEFT JOIN measurements USING (metric)
LEFT JOIN errors USING (metric)
GROUP BY metric
