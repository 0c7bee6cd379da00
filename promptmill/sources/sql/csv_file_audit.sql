SELECT
    file_id,
    file_name,
    CASE
        WHEN header IS NULL THEN 'empty' WHEN absent <> [] THEN 'missing_columns' ELSE 'loaded'
    END AS status,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([
        name FOR name IN header IF name NOT IN (
            'prompt_id', 'user_id', 'timestamp', 'prompt_text', 'error_description',
            'feedback_rating', 'completion_status', 'response_time', 'is_premium_user',
            'prompt_version', 'sentiment_score', 'user_segment', 'prompt_type', 'device_type',
            'location'
        )
    ]), ','), '') AS unknown_columns,
    len(records[2:]) AS record_count,
    coalesce(accepted, 0) AS accepted_records,
    record_count - accepted_records AS rejected_records
FROM csv_files
LEFT JOIN (SELECT file_id, count(*) AS accepted FROM csv_log GROUP BY file_id) USING (file_id)
