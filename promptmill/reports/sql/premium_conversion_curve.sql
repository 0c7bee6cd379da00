WITH lives AS (
    SELECT
        first(prompt_version ORDER BY timestamp, prompt_version) AS first_version,
        min(timestamp) AS started,
        min(timestamp) FILTER (is_premium_user) AS upgraded,
        max(timestamp) AS last_seen
    FROM log
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY user_id
),
endings AS (
    SELECT
        first_version,
        (coalesce(upgraded, last_seen)::DATE - started::DATE)::INTEGER AS days_since_start,
        count(upgraded) AS converted,
        count(*) - count(upgraded) AS censored
    FROM lives
    WHERE upgraded IS DISTINCT FROM started
    GROUP BY ALL
),
risks AS (
    SELECT
        first_version,
        days_since_start,
        sum(converted + censored)
            OVER (PARTITION BY first_version ORDER BY days_since_start DESC)::BIGINT AS at_risk,
        converted,
        censored
    FROM endings
)
SELECT
    *,
    1 - product(1 - converted / at_risk) OVER (PARTITION BY first_version ORDER BY days_since_start)
        AS cumulative_conversion
FROM risks
