WITH gains AS (
    SELECT metric, avg(value) FILTER (arm = 'v2') - avg(value) FILTER (arm = 'v1') AS gain
    FROM (
        UNPIVOT (
            SELECT
                user_id, prompt_version AS arm, feedback_rating, response_time,
                is_successful::DOUBLE AS is_successful, engagement_score
            FROM featured
            WHERE user_id IS NOT NULL
        ) ON COLUMNS(* EXCLUDE (user_id, arm)) INTO NAME metric VALUE value
    )
    GROUP BY metric, user_id
)
SELECT
    metric,
    count(gain) AS users,
    avg(gain) AS difference,
    stddev_samp(gain) / sqrt(count(gain)) AS std_error,
    difference - 1.96 * std_error AS ci_low,
    difference + 1.96 * std_error AS ci_high,
    coalesce(ci_low > 0 OR ci_high < 0, false) AS is_significant
FROM unnest(['feedback_rating', 'response_time', 'is_successful', 'engagement_score']) names(metric)
LEFT JOIN gains USING (metric)
GROUP BY metric
