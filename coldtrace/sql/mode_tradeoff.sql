-- Per transport mode as stored: risk counts and rate beside emissions per planned km.
SELECT transport_mode,
       CAST(count(*) AS BIGINT) AS legs,
       CAST(count(spoilage_risk_flag) AS BIGINT) AS scoreable_legs,
       CAST(count_if(coalesce(spoilage_risk_flag, false)) AS BIGINT) AS at_risk_legs,
       CAST(count_if(spoilage_risk_flag IS NULL) AS BIGINT) AS unscoreable_legs,
       CASE WHEN count(spoilage_risk_flag) > 0 THEN count_if(coalesce(spoilage_risk_flag, false)) / count(spoilage_risk_flag) END AS risk_rate,
       sum(estimated_emissions_kg) AS total_emissions_kg,
       sum(estimated_emissions_kg) / sum(CASE WHEN estimated_emissions_kg IS NOT NULL THEN planned_distance_km END) AS emissions_per_km
FROM leg_conditions f LEFT JOIN dim_route r ON f.route_id = r.route_id
GROUP BY transport_mode
