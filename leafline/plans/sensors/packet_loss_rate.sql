-- Per node and hour: the packets that the counters imply and those that arrived.
WITH boots AS (
    SELECT node_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, boot_no,
        max(seq)::BIGINT - min(seq) + 1 AS sent,
        count(DISTINCT seq) AS arrived
    FROM sensor_readings
    WHERE boot_no IS NOT NULL AND seq IS NOT NULL
    GROUP BY ALL
)
SELECT node_id, hour_start,
    count(*) AS n_boots,
    sum(sent)::BIGINT AS expected,
    sum(arrived)::BIGINT AS received,
    (expected - received) / expected AS loss_rate
FROM boots
GROUP BY node_id, hour_start
