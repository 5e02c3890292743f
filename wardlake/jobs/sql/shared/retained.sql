SELECT * FROM pathogenic WHERE read_depth > 10 AND allele_frequency > 0.2
