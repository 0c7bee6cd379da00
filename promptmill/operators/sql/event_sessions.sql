WITH spaced_events AS (
    SELECT
        user_id,
        ts,
        row_number() OVER timeline AS position,
        coalesce(ts - lag(ts) OVER timeline > INTERVAL 30 MINUTES, true) AS opens
    FROM events
    WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id,
    session_number,
    count(*) AS event_count,
    min(ts) AS session_start,
    max(ts) AS session_end,
    coalesce((epoch_us(session_end) - epoch_us(session_start)) / 1e6 / 60, 0)
        AS session_duration_minutes,
    CASE
        WHEN event_count = 1 THEN 'Single Query' WHEN event_count <= 3 THEN 'Short Session'
        WHEN event_count <= 6 THEN 'Medium Session' ELSE 'Long Session'
    END AS session_type
FROM (
    SELECT
        *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY position) AS session_number
    FROM spaced_events
)
GROUP BY user_id, session_number
