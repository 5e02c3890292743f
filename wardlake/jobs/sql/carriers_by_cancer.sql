WITH ties AS (
    SELECT DISTINCT gene, unnest(associated_cancers) AS cancer FROM gene_reference
)
SELECT filled(cancer) AS cancer, count(DISTINCT v.gene) AS gene_count, count(*) AS variant_count,
       count(DISTINCT patient_id) AS patient_count
FROM retained AS v LEFT JOIN ties AS t ON v.gene = t.gene AND t.cancer IS NOT NULL
GROUP BY ALL
