WITH keywords AS (
    SELECT flag, unnest(string_split(listed, ',')) AS keyword
    FROM (
        VALUES
            ('has_code_keywords', 'function,class,import,return,python,javascript,sql,code'),
            ('is_help_request', 'help,explain,how to,what is,guide,tutorial'),
            ('is_creative_request', 'write,create,generate,make,design,story')
    ) AS lists(flag, listed)
)
SELECT
    flag,
    keyword,
    count(searchable) AS prompts,
    count(*) FILTER (NOT contains(spaced_out, ' ' || keyword || ' ')) AS inside_word_prompts,
    inside_word_prompts / nullif(prompts, 0) AS inside_word_share
FROM keywords
LEFT JOIN (
    SELECT
        searchable,
        regexp_replace('|' || searchable || '|', '[^\pL\pM\pN ]', ' | ', 'g') AS spaced_out
    FROM featured
) ON contains(searchable, keyword)
GROUP BY flag, keyword
