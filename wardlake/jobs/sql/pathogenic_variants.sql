SELECT * FROM pathogenic
