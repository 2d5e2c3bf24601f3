-- Flagged loggers and their staged readings under alternative drift thresholds.
SELECT CAST(g.min_legs AS BIGINT) AS min_legs, CAST(b.min_bias_c AS DOUBLE) AS min_bias_c,
       CAST(count_if(d.legs_observed >= g.min_legs AND d.n > 0 AND abs(d.s) >= b.min_bias_c * 10000000000 * d.n) AS BIGINT) AS flagged_devices,
       CAST(coalesce(sum(CASE WHEN d.legs_observed >= g.min_legs AND d.n > 0 AND abs(d.s) >= b.min_bias_c * 10000000000 * d.n THEN r.readings END), 0) AS BIGINT) AS flagged_readings
FROM (VALUES (1), (2), (3), (4), (5)) g(min_legs)
CROSS JOIN (VALUES (1.0), (1.5), (2.0), (2.5)) b(min_bias_c)
CROSS JOIN device_stats d
LEFT JOIN (SELECT device_id, count(*) AS readings FROM stage_readings GROUP BY device_id) r ON d.device_id = r.device_id
GROUP BY g.min_legs, b.min_bias_c
