-- log: (FROM prompt_logs UNION ALL BY NAME FROM prompt_feed)
WITH described AS (
    SELECT
        delivery_id IS NULL AS in_log,
        prompt_type, user_segment, device_type, location, prompt_version, completion_status,
        time_period, sentiment_category,
        COLUMNS([
            'has_code_keywords', 'is_help_request', 'is_creative_request', 'is_fast_response',
            'is_premium'
        ])::INTEGER::VARCHAR,
        if(
            coalesce(given_rating, median(given_rating) FILTER (delivery_id IS NULL) OVER ()) >= 4,
            '1', '0'
        ) AS is_high_rating
    FROM featured
),
counts AS (
    SELECT
        feature,
        feature_value,
        count(*) FILTER (in_log) AS log_rows,
        count(*) FILTER (NOT in_log) AS feed_rows
    FROM described UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE in_log)))
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (log_rows + 0.5::DOUBLE) / sum(log_rows + 0.5::DOUBLE) OVER whole AS log_share,
        (feed_rows + 0.5::DOUBLE) / sum(feed_rows + 0.5::DOUBLE) OVER whole AS feed_share
    FROM counts
    WINDOW whole AS (PARTITION BY feature)
    QUALIFY sum(log_rows) OVER whole > 0 AND sum(feed_rows) OVER whole > 0
)
SELECT *, sum(value_drift) OVER (PARTITION BY feature) AS feature_drift
FROM (SELECT *, (feed_share - log_share) * ln(feed_share / log_share) AS value_drift FROM shares)
