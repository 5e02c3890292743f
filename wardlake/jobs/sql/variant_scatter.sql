SELECT clinical_significance, allele_frequency, read_depth FROM retained
