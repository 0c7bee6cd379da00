FROM csv_log
