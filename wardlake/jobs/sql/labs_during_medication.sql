WITH numbered AS (
    SELECT *, row_number() OVER () AS reading FROM judged_readings WHERE test_value IS NOT NULL
), covered AS (
    SELECT DISTINCT reading, medication_name, test_name, patient_id, test_value, is_abnormal
    FROM numbered JOIN prescriptions USING (patient_id)
    WHERE CAST(collected_at AS DATE) BETWEEN first_day AND last_day
)
SELECT medication_name, test_name, count(*) AS reading_count,
       count(DISTINCT patient_id) AS patient_count, avg(test_value) AS mean_value,
       count(*) FILTER (is_abnormal) AS abnormal_count
FROM covered
GROUP BY medication_name, test_name
