WITH pauses AS (
    SELECT user_id, timestamp, time_diff_minutes, unnest([5, 15, 30, 60, 120]) AS gap_minutes
    FROM spaced
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (time_diff_minutes > gap_minutes)
            OVER (PARTITION BY gap_minutes, user_id ORDER BY timestamp) AS breaks
    FROM pauses
)
SELECT
    gap_minutes,
    count(*) AS sessions,
    count(*) FILTER (size = 1) AS single_row_sessions,
    avg(size) AS avg_rows,
    max(size) AS max_rows,
    avg(microseconds / 1e6 / 60) AS avg_duration_minutes
FROM (
    SELECT
        gap_minutes,
        count(*) AS size,
        epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS microseconds
    FROM numbered
    GROUP BY gap_minutes, user_id, breaks
)
GROUP BY gap_minutes
