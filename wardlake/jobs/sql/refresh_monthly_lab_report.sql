SELECT strftime(collected_at, '%Y-%m') AS collection_month, test_name, count(*) AS reading_count,
       count(DISTINCT patient_id) AS patient_count, median(test_value) AS median_value,
       count(*) FILTER (is_abnormal) AS abnormal_count,
       max(max(received_at)) OVER (PARTITION BY collection_month) >= TIMESTAMP '2025-10-01'
           AS refreshed
FROM judged_readings
WHERE collected_at IS NOT NULL
GROUP BY collection_month, test_name
