-- Fully drifted legs that nonetheless carry a spoilage verdict.
SELECT f.leg_id, f.spoilage_risk_flag
FROM leg_conditions f
WHERE f.spoilage_risk_flag IS NOT NULL
  AND f.leg_id IN (SELECT leg_id FROM flag_drifted_readings GROUP BY leg_id
                   HAVING count(*) = count_if(is_drift_flagged))
