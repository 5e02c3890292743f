SELECT *, greatest(lab_rows, 1) * greatest(variant_rows, 1)
          * greatest(diagnosis_rows, 1) * greatest(medication_rows, 1) AS wide_rows
FROM (
    SELECT patient_id,
           count(*) FILTER (dataset = 'site_gamma_lab_results') AS lab_rows,
           count(*) FILTER (dataset = 'genomics_variants') AS variant_rows,
           count(*) FILTER (dataset = 'diagnoses_icd10') AS diagnosis_rows,
           count(*) FILTER (dataset = 'medications_log') AS medication_rows
    FROM master LEFT JOIN event_ids USING (patient_id)
    GROUP BY patient_id
)
