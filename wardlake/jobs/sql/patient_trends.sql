SELECT * FROM trends
