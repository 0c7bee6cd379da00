WITH keywords AS (
    SELECT
        topic,
        trim(regexp_replace(lower(keyword), '[\x09-\x0D\x1C-\x1F\x85\p{Z}]+', ' ', 'g'), ' ')
            AS phrase
    FROM topic_keywords
    WHERE topic IS NOT NULL AND phrase <> ''
)
SELECT
    prompt_id,
    coalesce(array_to_string(found, ','), '') AS topics,
    coalesce(len(found), 0)::INTEGER AS topic_count
FROM (
    SELECT
        prompt_id,
        (
            SELECT list(DISTINCT topic ORDER BY topic)
            FROM keywords
            WHERE contains(prompt_text_clean, phrase)
        ) AS found
    FROM cleaned
)
