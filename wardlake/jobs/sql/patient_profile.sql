WITH latest AS (
    SELECT patient_id, test_name,
           last(test_value ORDER BY collected_at, record_id, test_value) AS test_value
    FROM readings
    WHERE test_value IS NOT NULL AND collected_at IS NOT NULL
    GROUP BY patient_id, test_name
)
SELECT patient_id, site, gender, age,
       (SELECT count(*) FROM clean_labs WHERE patient_id = p.patient_id) AS lab_count,
       (SELECT count(*) FROM judged_readings WHERE patient_id = p.patient_id AND is_abnormal)
           AS abnormal_count,
       (SELECT count(*) FROM retained WHERE patient_id = p.patient_id) AS retained_variant_count,
       (SELECT count(*) FROM clean_diagnoses WHERE patient_id = p.patient_id) AS diagnosis_count,
       (SELECT count(DISTINCT folded(medication_name)) FROM clean_medications
        WHERE patient_id = p.patient_id) AS medication_count,
       (SELECT test_value FROM latest WHERE patient_id = p.patient_id AND test_name = 'hba1c')
           AS latest_hba1c,
       (SELECT test_value FROM latest WHERE patient_id = p.patient_id AND test_name = 'creatinine')
           AS latest_creatinine,
       patient_id IN (SELECT patient_id FROM cohort) AS high_risk
FROM aged_master AS p
