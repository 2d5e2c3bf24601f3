-- Fact legs whose ship date is null or has no calendar row.
SELECT leg_id, ship_date FROM leg_conditions
WHERE ship_date IS NULL OR ship_date NOT IN (SELECT date_day FROM dim_date)
