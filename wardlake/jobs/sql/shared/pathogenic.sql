SELECT * REPLACE (
    CASE folded(clinical_significance) WHEN 'pathogenic' THEN 'Pathogenic'
         ELSE 'Likely Pathogenic' END AS clinical_significance
)
FROM clean_variants
WHERE folded(clinical_significance) IN ('pathogenic', 'likely pathogenic')
