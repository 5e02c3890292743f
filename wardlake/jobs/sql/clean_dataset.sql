SELECT * FROM clean_beta
