SELECT * FROM per_gene
