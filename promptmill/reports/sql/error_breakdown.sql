SELECT
    completion_status,
    error_description,
    count(*) AS failures,
    count(DISTINCT user_id) AS affected_users,
    count(*) / sum(count(*)) OVER () AS share_of_failures,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM featured
WHERE has_error = 1
GROUP BY completion_status, error_description
