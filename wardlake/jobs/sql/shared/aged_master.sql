SELECT *, CAST(2026 - year(as_time(birth_date)) AS INTEGER) AS age
FROM master
