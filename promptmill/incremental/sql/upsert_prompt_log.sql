-- log: merged_log
FROM logged
