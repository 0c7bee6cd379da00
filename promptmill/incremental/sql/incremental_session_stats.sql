-- log: merged_log
WITH first_spaced AS (
    SELECT
        *,
        row_number() OVER timeline AS position,
        coalesce(timestamp - lag(timestamp) OVER timeline > INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT *, if(completion_status = 'Success', 1e0, 0e0) AS success FROM prompt_logs)
    WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY timestamp, prompt_id, success)
),
first_sessions AS (
    SELECT
        user_id || '_session_' || number AS session_id,
        user_id,
        count(prompt_id) AS prompts_in_session,
        min(timestamp) AS session_start,
        max(timestamp) AS session_end,
        avg(success) AS session_success_rate,
        CASE
            WHEN prompts_in_session = 1 THEN 'Single Query'
            WHEN prompts_in_session <= 3 THEN 'Short Session'
            WHEN prompts_in_session <= 6 THEN 'Medium Session' ELSE 'Long Session'
        END AS session_type
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY position) AS number
        FROM first_spaced
    )
    GROUP BY user_id, number
),
final_sessions AS (SELECT * EXCLUDE (session_duration_minutes, avg_session_rating) FROM sessions)
SELECT
    session_id,
    if(session_id IN (SELECT session_id FROM first_sessions), 'update', 'insert') AS change_type,
    * EXCLUDE (session_id)
FROM (FROM final_sessions EXCEPT FROM first_sessions)
UNION ALL
SELECT session_id, 'delete', * EXCLUDE (session_id)
FROM first_sessions ANTI JOIN final_sessions USING (session_id)
