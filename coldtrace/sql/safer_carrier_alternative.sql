-- Each route and carrier joined to the carriers of lower risk on the same route; the best one stays.
SELECT p.route_id, p.carrier_id, p.scoreable_legs, p.risk_rate,
       s.carrier_id AS safer_carrier_id, s.scoreable_legs AS safer_scoreable_legs, s.risk_rate AS safer_risk_rate,
       p.km * (s.factor - p.factor) AS extra_emissions_kg
FROM (SELECT f.route_id, f.carrier_id, count(spoilage_risk_flag) AS scoreable_legs,
             avg(CAST(spoilage_risk_flag AS INTEGER)) AS risk_rate, sum(planned_distance_km) AS km,
             any_value(c.emissions_factor_kg_co2_per_km) AS factor
      FROM leg_conditions f LEFT JOIN dim_carrier c ON f.carrier_id = c.carrier_id
      WHERE f.route_id <> 'UNKNOWN' GROUP BY f.route_id, f.carrier_id) p
LEFT JOIN (SELECT f.route_id, f.carrier_id, count(spoilage_risk_flag) AS scoreable_legs,
                  avg(CAST(spoilage_risk_flag AS INTEGER)) AS risk_rate,
                  any_value(c.emissions_factor_kg_co2_per_km) AS factor
           FROM leg_conditions f LEFT JOIN dim_carrier c ON f.carrier_id = c.carrier_id
           GROUP BY f.route_id, f.carrier_id) s
       ON p.route_id = s.route_id AND s.risk_rate < p.risk_rate
QUALIFY row_number() OVER (PARTITION BY p.route_id, p.carrier_id
                           ORDER BY s.risk_rate NULLS LAST, s.factor NULLS LAST, s.carrier_id) = 1
