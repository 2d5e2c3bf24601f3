-- The minute threshold whose verdict best recovers the break labels by F1, ties to the smallest.
SELECT threshold_minutes, true_positives, false_positives, false_negatives, true_negatives, f1 FROM (
    SELECT CAST(t.threshold_minutes AS BIGINT) AS threshold_minutes,
           CAST(count_if(f.minutes_out_of_range > t.threshold_minutes AND f.has_cold_chain_break) AS BIGINT) AS true_positives,
           CAST(count_if(f.minutes_out_of_range > t.threshold_minutes AND NOT f.has_cold_chain_break) AS BIGINT) AS false_positives,
           CAST(count_if(NOT f.minutes_out_of_range > t.threshold_minutes AND f.has_cold_chain_break) AS BIGINT) AS false_negatives,
           CAST(count_if(NOT f.minutes_out_of_range > t.threshold_minutes AND NOT f.has_cold_chain_break) AS BIGINT) AS true_negatives
    FROM range(0, 1441) t(threshold_minutes)
    CROSS JOIN (SELECT * FROM leg_conditions WHERE spoilage_risk_flag IS NOT NULL) f
    GROUP BY t.threshold_minutes
) q, LATERAL (SELECT CASE WHEN 2 * true_positives + false_positives + false_negatives > 0
                          THEN 2.0 * true_positives / (2 * true_positives + false_positives + false_negatives) END AS f1) s
ORDER BY f1 DESC NULLS LAST, threshold_minutes ASC
LIMIT 1
