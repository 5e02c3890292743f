SELECT * FROM clean_variants WHERE read_depth > 10 AND allele_frequency > 0.2
