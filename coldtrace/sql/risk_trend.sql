-- Per calendar day: legs shipped, risk counts and rate, empty days included.
SELECT d.date_day,
       CAST(coalesce(f.legs, 0) AS BIGINT) AS legs,
       CAST(coalesce(f.scoreable_legs, 0) AS BIGINT) AS scoreable_legs,
       CAST(coalesce(f.at_risk_legs, 0) AS BIGINT) AS at_risk_legs,
       CAST(coalesce(f.unscoreable_legs, 0) AS BIGINT) AS unscoreable_legs,
       CASE WHEN coalesce(f.scoreable_legs, 0) > 0 THEN f.at_risk_legs / f.scoreable_legs END AS risk_rate
FROM dim_date d LEFT JOIN (
    SELECT ship_date, count(*) AS legs, count(spoilage_risk_flag) AS scoreable_legs,
           count_if(coalesce(spoilage_risk_flag, false)) AS at_risk_legs, count_if(spoilage_risk_flag IS NULL) AS unscoreable_legs
    FROM leg_conditions GROUP BY ship_date
) f ON d.date_day = f.ship_date
