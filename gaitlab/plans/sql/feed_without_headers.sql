-- Feed lines whose first comma-separated field is not exactly 'Index'.
SELECT line_no, value
FROM sensor_feed
WHERE split_part(regexp_replace(value, '\r$', ''), ',', 1) <> 'Index'
