SELECT 'refined' AS zone, 'patients' AS table_name, count(*) AS row_count,
       count(DISTINCT patient_id) AS patient_count
FROM master
UNION ALL
SELECT 'refined', 'final_dataset', CAST(coalesce(sum(wide_rows), 0) AS BIGINT), count(*) FROM fanout
UNION ALL
SELECT 'refined', 'genomics_filtered', count(*), count(DISTINCT patient_id) FROM retained
UNION ALL
SELECT 'refined', 'lab_results', count(*), count(DISTINCT patient_id) FROM clean_labs
UNION ALL
SELECT 'consumption', 'patient_summary', 3 + count(DISTINCT gender) + count(DISTINCT site), NULL
FROM master
UNION ALL
SELECT 'consumption', 'lab_statistics', count(*) + (SELECT count(*) FROM per_test),
       count(DISTINCT patient_id)
FROM trends
UNION ALL
SELECT 'consumption', 'diagnosis_frequency', count(*), NULL FROM top_chapters
UNION ALL
SELECT 'consumption', 'variant_hotspots', least(count(*), 5), NULL FROM per_gene
UNION ALL
SELECT 'consumption', 'high_risk_patients', count(*), count(*) FROM cohort
UNION ALL
SELECT 'consumption', 'anomaly_flags', count(*), count(DISTINCT patient_id) FROM flags
UNION ALL
SELECT 'consumption', 'data_quality_metrics', count(*), NULL FROM cleaning_metrics
