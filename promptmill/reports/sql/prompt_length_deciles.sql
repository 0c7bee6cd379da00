SELECT
    decile::INTEGER AS decile,
    min(word_count) AS min_words,
    max(word_count) AS max_words,
    count(*) AS prompts,
    avg(is_successful) AS success_rate,
    avg(feedback_rating) AS avg_rating,
    avg(response_time) AS avg_response_time
FROM (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY word_count) - 1) // count(*) OVER () AS decile
    FROM featured
)
GROUP BY decile
