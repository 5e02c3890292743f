SELECT 'High Risk' AS patient_group, count(*) AS patient_count FROM cohort
UNION ALL
SELECT 'Other Patients', count(*) - (SELECT count(*) FROM cohort) FROM master
