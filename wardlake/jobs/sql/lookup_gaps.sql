SELECT lookup_name, unmatched_value, count(*) AS row_count,
       count(DISTINCT patient_id) AS patient_count
FROM (
    SELECT 'lab_test_ranges' AS lookup_name, test_name AS unmatched_value, patient_id
    FROM readings WHERE test_name NOT IN (SELECT test_name FROM lab_test_ranges)
    UNION ALL
    SELECT 'gene_reference', gene, patient_id
    FROM clean_variants WHERE gene NOT IN (SELECT gene FROM gene_reference)
    UNION ALL
    SELECT 'icd10_chapters', upper(stripped(icd10_code)), patient_id
    FROM chaptered WHERE chapter = 'unknown'
)
GROUP BY lookup_name, unmatched_value
