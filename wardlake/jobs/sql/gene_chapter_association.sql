WITH population AS (
    SELECT DISTINCT patient_id FROM clean_variants WHERE patient_id <> 'unknown'
), genes AS (
    SELECT gene, list(DISTINCT patient_id) AS carriers
    FROM retained JOIN population USING (patient_id) GROUP BY gene
), chapters AS (
    SELECT chapter, list(DISTINCT patient_id) AS diagnosed
    FROM chaptered JOIN population USING (patient_id) WHERE chapter <> 'unknown' GROUP BY chapter
), cells AS (
    SELECT gene, chapter, len(list_intersect(carriers, diagnosed)) AS carriers_with,
           len(carriers) - carriers_with AS carriers_without,
           len(diagnosed) - carriers_with AS others_with,
           (SELECT count(*) FROM population) - len(list_distinct(carriers || diagnosed))
               AS others_without
    FROM genes, chapters
)
SELECT *, (carriers_with + 0.5) * (others_without + 0.5)
          / ((carriers_without + 0.5) * (others_with + 0.5)) AS odds_ratio
FROM cells
