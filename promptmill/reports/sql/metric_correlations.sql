WITH pairs AS (
    SELECT metric_a, unnest([name FOR name IN names IF name > metric_a]) AS metric_b
    FROM (
        SELECT
            ['feedback_rating', 'is_successful', 'response_time', 'sentiment_score', 'word_count']
                AS names,
            unnest(names) AS metric_a
    )
),
measurements AS MATERIALIZED (
    UNPIVOT (
        SELECT
            row_number() OVER () AS prompt,
            given_rating AS feedback_rating, response_time, sentiment_score,
            is_successful::DOUBLE AS is_successful, word_count::DOUBLE AS word_count
        FROM featured
    ) ON COLUMNS(* EXCLUDE (prompt))
),
points AS (
    SELECT
        a.name AS metric_a,
        b.name AS metric_b,
        a.value AS x,
        b.value AS y,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
            + count(*) OVER (PARTITION BY a.name, b.name, a.value) / 2 AS x_rank,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
            + count(*) OVER (PARTITION BY a.name, b.name, b.value) / 2 AS y_rank
    FROM measurements AS a JOIN measurements AS b ON a.prompt = b.prompt AND a.name < b.name
)
SELECT
    metric_a,
    metric_b,
    count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM pairs LEFT JOIN points USING (metric_a, metric_b)
GROUP BY metric_a, metric_b
