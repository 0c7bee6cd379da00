WITH cells AS (
    SELECT *, trim(value, (FROM white_space)) AS stripped
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (
                if(feedback_rating = 0, 0, feedback_rating) AS feedback_rating,
                if(response_time = 0, 0, response_time) AS response_time,
                if(sentiment_score = 0, 0, sentiment_score) AS sentiment_score
            )
            FROM logged
        )
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(name) AS total_rows,
    count(name) - count(value) AS missing_rows,
    count(*) FILTER (stripped = '') AS blank_rows,
    count(*) FILTER (stripped NOT IN ('', value)) AS padded_rows,
    count(DISTINCT value) AS distinct_values
FROM (DESCRIBE prompt_logs) LEFT JOIN cells ON name = column_name
GROUP BY column_name
