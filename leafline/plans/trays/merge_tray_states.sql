-- The states after the newest reading and crop choice, where those are later than the state.
WITH reading AS (
    SELECT *
    FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, reading_id DESC) = 1
),
poll AS (
    SELECT *
    FROM crop_selections
    WHERE selected_crop <> ''
    QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, poll_id DESC) = 1
),
merged AS (
    SELECT tray_id, is_stored, updated_at, sensors, reading.ts AS reading_ts, poll.ts AS poll_ts,
        kept.selected_crop AS stored_crop, poll.selected_crop AS polled_crop,
        temperature, humidity, ph, n, p, k,
        coalesce(reading.ts > coalesce(updated_at, '-infinity'), false) AS takes_reading,
        coalesce(poll.ts > coalesce(updated_at, '-infinity'), false) AS takes_poll
    FROM (SELECT *, true AS is_stored FROM tray_states) kept
    FULL JOIN reading USING (tray_id)
    FULL JOIN poll USING (tray_id)
)
SELECT tray_id,
    CASE WHEN is_stored IS NULL THEN 'inserted'
         WHEN takes_reading OR takes_poll THEN 'updated'
         ELSE 'kept' END AS action,
    greatest(updated_at, if(takes_reading, reading_ts, NULL), if(takes_poll, poll_ts, NULL))
        AS updated_at,
    if(takes_poll, polled_crop, stored_crop) AS selected_crop,
    if(takes_reading, temperature, sensors.temperature) AS temperature,
    if(takes_reading, humidity, sensors.humidity) AS humidity,
    if(takes_reading, ph, sensors.ph) AS ph,
    if(takes_reading, n, sensors.n) AS n,
    if(takes_reading, p, sensors.p) AS p,
    if(takes_reading, k, sensors.k) AS k
FROM merged
