-- At-risk, safe and unscoreable legs per minute threshold.
SELECT CAST(t.threshold_minutes AS BIGINT) AS threshold_minutes,
       CAST(count_if(f.spoilage_risk_flag IS NOT NULL AND f.minutes_out_of_range > t.threshold_minutes) AS BIGINT) AS at_risk_legs,
       CAST(count_if(f.spoilage_risk_flag IS NOT NULL AND f.minutes_out_of_range <= t.threshold_minutes) AS BIGINT) AS safe_legs,
       CAST(count_if(f.spoilage_risk_flag IS NULL) AS BIGINT) AS unscoreable_legs
FROM (VALUES (0), (15), (30), (45), (60), (90), (120), (180), (240)) t(threshold_minutes)
CROSS JOIN leg_conditions f
GROUP BY t.threshold_minutes
