-- Each accelerometer reading's epoch-aligned 10 s bucket number (floor division).
SELECT idx, arrival_ms, (arrival_ms - ((arrival_ms % 10000) + 10000) % 10000) // 10000 AS bucket
FROM acc_readings
