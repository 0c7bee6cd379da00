WITH paths AS (
    SELECT
        session_id,
        ['(start)'] || list(label ORDER BY timestamp, prompt_id, label) || ['(end)'] AS path
    FROM (SELECT *, coalesce(prompt_type, '(unknown)') AS label FROM placed)
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY session_id
)
SELECT
    from_type,
    to_type,
    count(*) AS transitions,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (SELECT session_id, unnest(path[:-2]) AS from_type, unnest(path[2:]) AS to_type FROM paths)
GROUP BY from_type, to_type
