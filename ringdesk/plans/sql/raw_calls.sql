SELECT * FROM call_log
