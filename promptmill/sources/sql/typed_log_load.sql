SELECT * EXCLUDE (file_id) FROM typed_records WHERE record_id IS NOT NULL
