SELECT dataset, rows_in, rows_out,
       (SELECT count(*) FROM raw_cells AS c WHERE c.dataset = sizes.dataset AND cell IS NULL)
           AS nulls_handled,
       rows_in - rows_out AS duplicates_removed, CAST(0 AS BIGINT) AS encoding_fixed
FROM (
    SELECT 'site_alpha_patients' AS dataset, count(*) AS rows_in,
           count(DISTINCT (filled(patient_id), filled(first_name), filled(last_name), filled(sex),
                           filled(date_of_birth), filled(phone), filled(city), received_at))
               AS rows_out
    FROM site_alpha_patients
    UNION ALL
    SELECT 'site_beta_patients', count(*), (SELECT count(*) FROM clean_beta)
    FROM site_beta_patients
    UNION ALL
    SELECT 'site_gamma_lab_results', count(*), (SELECT count(*) FROM clean_labs)
    FROM site_gamma_lab_results
    UNION ALL
    SELECT 'genomics_variants', count(*), (SELECT count(*) FROM clean_variants)
    FROM genomics_variants
    UNION ALL
    SELECT 'diagnoses_icd10', count(*), (SELECT count(*) FROM clean_diagnoses)
    FROM diagnoses_icd10
    UNION ALL
    SELECT 'medications_log', count(*), (SELECT count(*) FROM clean_medications)
    FROM medications_log
) AS sizes
