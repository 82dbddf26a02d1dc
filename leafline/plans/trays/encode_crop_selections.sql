-- Every selected crop with its position among the samples' labels.
WITH crops AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS code
    FROM (SELECT DISTINCT label FROM crop_samples WHERE label <> '')
)
SELECT DISTINCT poll_id, tray_id, selected_crop, code IS NOT NULL AS known, code
FROM crop_selections LEFT JOIN crops ON label = selected_crop
WHERE selected_crop <> ''
