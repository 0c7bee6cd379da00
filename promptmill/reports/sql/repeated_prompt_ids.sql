WITH disagreements AS (
    SELECT prompt_id, string_agg(name, ',' ORDER BY name) AS names
    FROM (
        UNPIVOT (
            SELECT prompt_id, count(DISTINCT [COLUMNS(* EXCLUDE (prompt_id))])
            FROM logged
            GROUP BY prompt_id
        ) ON COLUMNS(* EXCLUDE (prompt_id))
    )
    WHERE value > 1
    GROUP BY prompt_id
)
SELECT
    prompt_id,
    count(*) AS row_count,
    count(DISTINCT logged) AS distinct_rows,
    coalesce(any_value(names), '') AS differing_columns
FROM logged LEFT JOIN disagreements USING (prompt_id)
WHERE prompt_id IS NOT NULL
GROUP BY prompt_id
HAVING count(*) > 1
