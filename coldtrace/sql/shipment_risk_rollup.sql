-- Per shipment: legs, scoreable and at-risk legs, verdict, exposure and emissions.
SELECT shipment_id,
       CAST(count(*) AS BIGINT) AS legs,
       CAST(count(spoilage_risk_flag) AS BIGINT) AS scoreable_legs,
       CAST(count_if(coalesce(spoilage_risk_flag, false)) AS BIGINT) AS at_risk_legs,
       CASE WHEN count_if(coalesce(spoilage_risk_flag, false)) > 0 THEN true
            WHEN count(spoilage_risk_flag) = 0 THEN NULL ELSE false END AS is_at_risk,
       CAST(sum(minutes_out_of_range) AS BIGINT) AS minutes_out_of_range,
       max(max_temp_deviation_c) AS max_temp_deviation_c,
       sum(estimated_emissions_kg) AS estimated_emissions_kg
FROM leg_conditions GROUP BY shipment_id
