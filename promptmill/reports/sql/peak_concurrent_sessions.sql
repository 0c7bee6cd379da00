WITH stays AS (
    SELECT date::DATE AS date, greatest(session_start, date) AS opens, session_end AS closes
    FROM (
        SELECT
            *,
            unnest(generate_series(session_start::DATE, session_end::DATE, INTERVAL 1 DAY)) AS date
        FROM sessions
    )
),
moments AS (
    SELECT moment.date, moment.opens, any_value(opening) AS opening, count(*) AS open
    FROM (SELECT date, opens, count(*) AS opening FROM stays GROUP BY date, opens) AS moment
    JOIN stays ON stays.date = moment.date AND moment.opens BETWEEN stays.opens AND stays.closes
    GROUP BY moment.date, moment.opens
)
SELECT
    date,
    sum(opening)::BIGINT AS sessions,
    max(open) AS peak_sessions,
    first(opens ORDER BY open DESC, opens) AS peak_at
FROM moments
GROUP BY date
