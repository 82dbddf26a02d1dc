-- The stored state documents, and a default one for every other known tray.
WITH newcomers AS (
    (SELECT tray_id FROM sensor_readings UNION SELECT tray_id FROM crop_selections)
    EXCEPT SELECT tray_id FROM tray_states
)
SELECT tray_id, false AS created, available_crops, selected_crop, sensors, ai_output
FROM tray_states
UNION ALL
SELECT tray_id, true,
    ['rice', 'maize', 'chickpea', 'kidneybeans', 'pigeonpeas', 'mothbeans', 'mungbean', 'blackgram',
     'lentil', 'pomegranate', 'banana', 'mango', 'grapes', 'watermelon', 'muskmelon', 'apple',
     'orange', 'papaya', 'coconut', 'cotton', 'jute', 'coffee'],
    'rice',
    {temperature: 0e0, humidity: 0e0, ph: 0e0, n: 0e0, p: 0e0, k: 0e0} AS zeros,
    {predicted_crop: '', suggested_conditions: zeros}
FROM newcomers
