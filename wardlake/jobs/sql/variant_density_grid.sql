WITH points AS (
    SELECT clinical_significance,
           allele_frequency - min(allele_frequency) OVER () AS x,
           max(allele_frequency) OVER () - min(allele_frequency) OVER () AS width,
           read_depth - min(read_depth) OVER () AS y,
           max(read_depth) OVER () - min(read_depth) OVER () AS height
    FROM retained
    WHERE allele_frequency <= 1
)
SELECT clinical_significance,
       CAST(if(width = 0, 10, least(floor(x * 20 / width), 19)) AS INTEGER) AS frequency_bin,
       CAST(if(height = 0, 10, least(floor(y * 20 / height), 19)) AS INTEGER) AS depth_bin,
       count(*) AS variant_count
FROM points
GROUP BY ALL
