-- The logs that arise from the other input tables: loaded from text, or merged with the feed.
csv_files AS (
    SELECT
        file_id,
        file_name,
        [
            [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(
                    regexp_replace(record, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,"]*),', 1
                )
            ]
            FOR record IN regexp_extract_all(
                regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'
            )
            IF record <> chr(13)
        ] AS records,
        records[1] AS header,
        [
            name
            FOR name IN [
                'completion_status', 'error_description', 'feedback_rating', 'is_premium_user',
                'prompt_id', 'prompt_text', 'prompt_version', 'response_time', 'sentiment_score',
                'timestamp', 'user_id', 'user_segment'
            ]
            IF NOT list_contains(header, name)
        ] AS absent
    FROM prompt_log_files
),
csv_records AS (
    SELECT
        file_id,
        fields[list_position(header, 'prompt_id')] AS prompt_id,
        fields[list_position(header, 'user_id')] AS user_id,
        fields[list_position(header, 'timestamp')] AS timestamp,
        fields[list_position(header, 'prompt_text')] AS prompt_text,
        fields[list_position(header, 'error_description')] AS error_description,
        fields[list_position(header, 'feedback_rating')] AS feedback_rating,
        fields[list_position(header, 'completion_status')] AS completion_status,
        fields[list_position(header, 'response_time')] AS response_time,
        fields[list_position(header, 'is_premium_user')] AS is_premium_user,
        fields[list_position(header, 'prompt_version')] AS prompt_version,
        fields[list_position(header, 'sentiment_score')] AS sentiment_score,
        fields[list_position(header, 'user_segment')] AS user_segment,
        fields[list_position(header, 'prompt_type')] AS prompt_type,
        fields[list_position(header, 'device_type')] AS device_type,
        fields[list_position(header, 'location')] AS location
    FROM (SELECT file_id, header, unnest(records[2:]) AS fields FROM csv_files WHERE absent = [])
    WHERE len(fields) <= len(header)
),
text_records AS (
    SELECT
        record_id,
        file_id,
        CASE WHEN COLUMNS(* EXCLUDE (record_id, file_id)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (record_id, file_id)) END
    FROM (FROM prompt_log_raw UNION ALL BY NAME FROM csv_records)
),
parsed_records AS (
    SELECT
        * REPLACE (
            try_cast(regexp_extract(prompt_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS prompt_id,
            try_cast(regexp_extract(
                timestamp,
                '^ *(\d{4}-\d\d-\d\d(?: *$|[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?))'
                    || '(?:Z|[+-]\d\d:\d\d)? *$',
                1
            )[:26] AS TIMESTAMP) AS timestamp,
            try_cast(regexp_extract(feedback_rating, number, 1) AS DOUBLE) AS feedback_rating,
            try_cast(regexp_extract(response_time, number, 1) AS DOUBLE) AS response_time,
            try_cast(regexp_extract(sentiment_score, number, 1) AS DOUBLE) AS sentiment_score,
            try_cast(
                regexp_extract(lower(is_premium_user), '^ *(true|false|1|0) *$', 1) AS BOOLEAN
            ) AS is_premium_user
        ),
        texts AS given
    FROM (
        SELECT *, '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$' AS number FROM text_records
    ) AS texts
),
typed_records AS (
    SELECT
        * EXCLUDE (given, number),
        concat_ws(
            ',',
            if(feedback_rating IS NULL AND given.feedback_rating NOT NULL, 'feedback_rating', NULL),
            if(is_premium_user IS NULL, 'is_premium_user', NULL),
            if(prompt_id IS NULL AND given.prompt_id NOT NULL, 'prompt_id', NULL),
            if(response_time IS NULL AND given.response_time NOT NULL, 'response_time', NULL),
            if(sentiment_score IS NULL AND given.sentiment_score NOT NULL, 'sentiment_score', NULL),
            if(timestamp IS NULL AND given.timestamp NOT NULL, 'timestamp', NULL)
        ) AS bad_columns
    FROM parsed_records
),
csv_log AS (
    SELECT * EXCLUDE (record_id, bad_columns)
    FROM typed_records
    WHERE file_id IS NOT NULL AND bad_columns = ''
),
latest_deliveries AS (
    FROM prompt_feed
    WHERE prompt_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY prompt_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged_log AS (
    FROM prompt_logs ANTI JOIN latest_deliveries USING (prompt_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM latest_deliveries
),
on_time_deliveries AS (
    FROM prompt_feed WHERE timestamp BETWEEN received_at - INTERVAL 2 HOURS AND received_at
),
feed_with_stored_median AS (
    SELECT * REPLACE (
        coalesce(
            if(isnan(feedback_rating), NULL, feedback_rating),
            (SELECT median(if(isnan(feedback_rating), NULL, feedback_rating)) FROM prompt_logs)
        ) AS feedback_rating
    )
    FROM prompt_feed
)
