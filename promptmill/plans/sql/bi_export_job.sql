-- log: csv_log
FROM dashboard
