SELECT * FROM per_test
