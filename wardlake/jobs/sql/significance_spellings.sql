SELECT clinical_significance AS spelling,
       coalesce(array_to_string([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(stripped(clinical_significance), '\pL+|\PL')
       ], ''), '') AS standard_spelling,
       folded(clinical_significance) IN ('pathogenic', 'likely pathogenic') AS is_pathogenic,
       count(*) AS variant_count
FROM clean_variants
GROUP BY clinical_significance
