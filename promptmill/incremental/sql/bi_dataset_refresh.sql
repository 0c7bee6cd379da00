-- log: merged_log
FROM dashboard
