-- Per feed and hour: the delay from event to arrival, and the rows that took over 30 seconds.
WITH arrivals AS (
    SELECT 'sensor_readings' AS feed, reading_id, ts, received_at FROM sensor_readings
    UNION SELECT 'sensor_lines', line_id, ts, received_at FROM sensor_lines
    UNION SELECT 'vision_results', result_id, ts, received_at FROM vision_results
    UNION SELECT 'crop_selections', poll_id, ts, received_at FROM crop_selections
    UNION SELECT 'camera_frames', frame_id, ts, received_at FROM camera_frames
),
delays AS (
    SELECT feed, ts, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM arrivals
)
SELECT feed, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (delay > 30) AS n_late,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
