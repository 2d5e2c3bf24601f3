-- The fact over accepted rows only.
SELECT * FROM leg_conditions
