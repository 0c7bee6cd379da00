SELECT
    least(length(regexp_extract(outcomes, '0*$')), 5)::INTEGER AS failures_in_a_row,
    count(*) AS prompts,
    count(*) - count(next_success) AS exits,
    exits / prompts AS exit_rate,
    avg(next_success) AS next_success_rate
FROM (
    SELECT
        string_agg(is_successful, '') OVER (steps ROWS 5 PRECEDING) AS outcomes,
        lead(is_successful) OVER steps AS next_success
    FROM placed
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW steps AS (PARTITION BY session_id ORDER BY user_position)
)
GROUP BY failures_in_a_row
