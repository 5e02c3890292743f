SELECT sha256('release-1:' || patient_id) AS subject_id, site, gender, age_band, event_type,
       folded(code) AS code, test_value,
       CAST(day - min(day) OVER (PARTITION BY patient_id) AS INTEGER) AS study_day
FROM (
    SELECT patient_id, site, gender,
           CASE WHEN age BETWEEN 0 AND 120 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9)
                ELSE 'unknown' END AS age_band
    FROM aged_master
    WHERE patient_id <> 'unknown'
    QUALIFY count(*) OVER (PARTITION BY site, gender, age_band) >= 5
)
LEFT JOIN (
    SELECT patient_id, 'lab' AS event_type, test_name AS code, test_value,
           CAST(collected_at AS DATE) AS day
    FROM readings
    UNION ALL
    SELECT patient_id, 'diagnosis', icd10_code, NULL, as_day(diagnosis_date) FROM clean_diagnoses
    UNION ALL
    SELECT patient_id, 'medication', medication_name, NULL, as_day(start_date)
    FROM clean_medications
    UNION ALL
    SELECT patient_id, 'variant', gene, NULL, NULL FROM retained
) USING (patient_id)
