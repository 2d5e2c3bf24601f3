-- Per route: risk counts and rate beside total and mean estimated emissions.
SELECT f.route_id, r.transport_mode, f.legs, f.scoreable_legs, f.at_risk_legs, f.unscoreable_legs,
       f.risk_rate, f.total_emissions_kg, f.mean_emissions_kg
FROM (
    SELECT route_id,
           CAST(count(*) AS BIGINT) AS legs,
           CAST(count(spoilage_risk_flag) AS BIGINT) AS scoreable_legs,
           CAST(count_if(coalesce(spoilage_risk_flag, false)) AS BIGINT) AS at_risk_legs,
           CAST(count_if(spoilage_risk_flag IS NULL) AS BIGINT) AS unscoreable_legs,
           CASE WHEN count(spoilage_risk_flag) > 0 THEN count_if(coalesce(spoilage_risk_flag, false)) / count(spoilage_risk_flag) END AS risk_rate,
           sum(estimated_emissions_kg) AS total_emissions_kg,
           avg(estimated_emissions_kg) AS mean_emissions_kg
    FROM leg_conditions GROUP BY route_id
) f LEFT JOIN dim_route r ON f.route_id = r.route_id
