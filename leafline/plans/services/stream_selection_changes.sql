-- The polls whose crop differs from the tray's poll before.
WITH polls AS (
    SELECT DISTINCT poll_id, tray_id, ts, selected_crop AS crop
    FROM crop_selections
    WHERE selected_crop <> ''
),
changes AS (
    SELECT *, lag(crop) OVER (PARTITION BY tray_id ORDER BY ts, poll_id) AS previous_crop
    FROM polls
    QUALIFY crop IS DISTINCT FROM previous_crop
)
SELECT * FROM changes
