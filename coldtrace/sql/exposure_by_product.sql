-- Distribution of minutes out of range per product over scoreable legs.
SELECT f.product_id, p.product_name, f.scoreable_legs, f.mean_minutes, f.median_minutes, f.p90_minutes, f.max_minutes
FROM (
    SELECT product_id,
           CAST(count(m) AS BIGINT) AS scoreable_legs,
           avg(m) AS mean_minutes,
           quantile_cont(m, 0.5) AS median_minutes,
           quantile_cont(m, 0.9) AS p90_minutes,
           CAST(max(m) AS BIGINT) AS max_minutes
    FROM (SELECT product_id, CASE WHEN spoilage_risk_flag IS NOT NULL THEN minutes_out_of_range END AS m FROM leg_conditions)
    GROUP BY product_id
) f LEFT JOIN dim_product p ON f.product_id = p.product_id
