SELECT
    word,
    count(*) AS prompts,
    avg(has_error) AS failure_rate,
    avg(has_error) / (SELECT nullif(avg(has_error), 0) FROM featured) AS failure_lift,
    avg(feedback_rating) AS avg_rating
FROM (
    SELECT
        unnest(list_distinct(regexp_extract_all(prompt_text_clean, '[\pL\pM\pN]+'))) AS word,
        has_error,
        feedback_rating
    FROM featured
)
GROUP BY word
HAVING count(*) >= 20
