WITH cells AS (
    SELECT
        month_start,
        prompt_type,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
        avg(is_successful) AS rate
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM featured)
    WHERE month_start IS NOT NULL
    GROUP BY month_start, prompt_type
),
previous AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM cells),
shifts AS (
    SELECT
        coalesce(cells.month_start, previous.month_start) AS month_start,
        coalesce(cells.prompt_type, previous.prompt_type) AS prompt_type,
        coalesce(previous.share, 0) AS previous_share,
        coalesce(cells.share, 0) AS prompt_share,
        previous.rate AS previous_success_rate,
        cells.rate AS success_rate,
        coalesce(cells.rate - previous.rate, 0) * (prompt_share + previous_share) / 2 AS by_rate,
        coalesce(cells.share * cells.rate, 0) - coalesce(previous.share * previous.rate, 0) AS total
    FROM cells
    FULL JOIN previous
        ON cells.month_start = previous.month_start
        AND cells.prompt_type IS NOT DISTINCT FROM previous.prompt_type
)
SELECT * EXCLUDE (by_rate, total), total - by_rate AS mix_effect, by_rate AS rate_effect
FROM shifts SEMI JOIN cells USING (month_start) SEMI JOIN previous USING (month_start)
