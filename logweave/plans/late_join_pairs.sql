-- Order pairs completed after both topics had moved past their window, and the wait each needed.
WITH a AS (SELECT * FROM appliance_orders JOIN appliance_arrivals USING ("partition", "offset")),
     e AS (SELECT * FROM electronic_orders JOIN electronic_arrivals USING ("partition", "offset")),
     seen AS (SELECT arrived_at, "timestamp" AS a_seen, NULL::TIMESTAMPTZ AS e_seen FROM a
              UNION ALL SELECT arrived_at, NULL, "timestamp" FROM e),
     progress AS (
         SELECT DISTINCT arrived_at, max(a_seen) OVER earlier AS a_time, max(e_seen) OVER earlier AS e_time FROM seen
         WINDOW earlier AS (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
     ), pairs AS (
         SELECT a.key AS user_key, a."partition" AS a_partition, a."offset" AS a_offset, e."partition" AS e_partition,
                e."offset" AS e_offset, CASE WHEN a.arrived_at > e.arrived_at THEN 'appliance' ELSE 'electronic' END AS late_side,
                greatest(a.arrived_at, e.arrived_at) AS arrived_at,
                CASE WHEN a.arrived_at > e.arrived_at THEN e."timestamp" ELSE a."timestamp" END AS partner_time
         FROM a JOIN e ON a.key = e.key AND abs(epoch_us(a."timestamp") - epoch_us(e."timestamp")) <= 1800000000
         WHERE a.value IS NOT NULL AND e.value IS NOT NULL
     ), timed AS (
         SELECT *, epoch_us(least(a_time, e_time)) - epoch_us(partner_time) - 1800000000 AS needed
         FROM pairs JOIN progress USING (arrived_at) WHERE a_time IS NOT NULL AND e_time IS NOT NULL
     )
SELECT user_key, a_partition, a_offset, e_partition, e_offset, late_side, ceil(needed / 1000)::BIGINT AS grace_needed_ms
FROM timed WHERE needed > 0
