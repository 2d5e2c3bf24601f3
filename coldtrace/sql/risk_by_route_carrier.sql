-- Risk counts, rate and dense rank (highest rate first) per route and carrier.
SELECT route_id, carrier_id, legs, scoreable_legs, at_risk_legs, unscoreable_legs, risk_rate,
       CAST(CASE WHEN risk_rate IS NOT NULL THEN dense_rank() OVER (ORDER BY risk_rate DESC NULLS LAST) END AS BIGINT) AS risk_rank
FROM (
    SELECT route_id, carrier_id,
           CAST(count(*) AS BIGINT) AS legs,
           CAST(count(spoilage_risk_flag) AS BIGINT) AS scoreable_legs,
           CAST(count_if(coalesce(spoilage_risk_flag, false)) AS BIGINT) AS at_risk_legs,
           CAST(count_if(spoilage_risk_flag IS NULL) AS BIGINT) AS unscoreable_legs,
           CASE WHEN count(spoilage_risk_flag) > 0 THEN count_if(coalesce(spoilage_risk_flag, false)) / count(spoilage_risk_flag) END AS risk_rate
    FROM leg_conditions GROUP BY route_id, carrier_id
)
