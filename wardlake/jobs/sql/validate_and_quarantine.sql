WITH checked AS (
    SELECT 'site_alpha_patients' AS dataset, patient_id AS id,
           as_time(date_of_birth) IS NULL AS undated,
           2026 - year(as_time(date_of_birth)) BETWEEN 0 AND 120 AS sound
    FROM site_alpha_patients
    UNION ALL
    SELECT 'site_beta_patients', patientid, as_time(birthdate) IS NULL,
           2026 - year(as_time(birthdate)) BETWEEN 0 AND 120
    FROM site_beta_patients
    UNION ALL
    SELECT 'site_gamma_lab_results', patient_ref, as_time(collection_date) IS NULL,
           as_number(test_value) IS NOT NULL
    FROM site_gamma_lab_results
    UNION ALL
    SELECT 'genomics_variants', patient_ref, false,
           allele_frequency BETWEEN 0 AND 1 AND read_depth >= 1
    FROM genomics_variants
    UNION ALL
    SELECT 'diagnoses_icd10', patient_id, as_time(diagnosis_date) IS NULL,
           regexp_matches(stripped(icd10_code), '^[A-Za-z][0-9][A-Za-z0-9]')
    FROM diagnoses_icd10
    UNION ALL
    SELECT 'medications_log', patient_id, as_time(start_date) IS NULL,
           coalesce(as_time(end_date) >= as_time(start_date), true)
    FROM medications_log
)
SELECT dataset,
       CASE WHEN filled(id) = 'unknown' OR stripped(id) = '' THEN 'missing_id'
            WHEN undated THEN 'bad_date' WHEN sound THEN 'accepted' ELSE 'bad_value' END AS outcome,
       count(*) AS row_count
FROM checked
GROUP BY ALL
