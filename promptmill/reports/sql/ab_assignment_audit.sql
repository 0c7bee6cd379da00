SELECT
    *,
    pow(v1_only_users - v2_only_users, 2) / nullif(v1_only_users + v2_only_users, 0) AS chi_square,
    coalesce(chi_square > 10.828, false) AS is_unbalanced
FROM (
    SELECT
        coalesce(sum(v1), 0)::BIGINT AS v1_prompts,
        coalesce(sum(v2), 0)::BIGINT AS v2_prompts,
        coalesce(sum(prompts - v1 - v2), 0)::BIGINT AS other_prompts,
        count(user_id) FILTER (v1 > 0 AND v2 = 0) AS v1_only_users,
        count(user_id) FILTER (v1 = 0 AND v2 > 0) AS v2_only_users,
        count(user_id) FILTER (v1 > 0 AND v2 > 0) AS both_arm_users,
        (
            SELECT count(session_id) FROM (
                SELECT session_id FROM placed
                GROUP BY session_id HAVING sum(is_version_v1) > 0 AND sum(is_version_v2) > 0
            )
        ) AS mixed_sessions
    FROM (
        SELECT user_id, count(*) AS prompts, sum(is_version_v1) AS v1, sum(is_version_v2) AS v2
        FROM featured
        GROUP BY user_id
    )
)
