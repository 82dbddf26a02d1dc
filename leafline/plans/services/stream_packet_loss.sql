-- Per node and boot: the share of packets lost, and whether it reaches 0.5%.
SELECT node_id, boot_no,
    max(seq)::BIGINT - min(seq) + 1 AS expected,
    count(DISTINCT seq) AS received,
    (expected - received) / expected AS loss_rate,
    200 * (expected - received) >= expected AS over_target
FROM sensor_readings
WHERE boot_no IS NOT NULL AND seq IS NOT NULL
GROUP BY node_id, boot_no
