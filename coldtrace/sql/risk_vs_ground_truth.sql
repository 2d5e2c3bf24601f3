-- Legs per (known break label, verdict), null verdict as its own group.
SELECT has_cold_chain_break, spoilage_risk_flag, CAST(count(*) AS BIGINT) AS legs
FROM leg_conditions GROUP BY has_cold_chain_break, spoilage_risk_flag
