SELECT gene, count(*) AS variant_count, avg(allele_frequency) AS mean_allele_frequency,
       quantile_cont(allele_frequency, 0.25) AS allele_frequency_25th,
       quantile_cont(allele_frequency, 0.75) AS allele_frequency_75th
FROM retained
GROUP BY gene
