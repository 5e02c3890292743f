WITH centred AS (
    SELECT record_id, patient_id, test_name, test_value,
           median(test_value) OVER (PARTITION BY test_name) AS test_median
    FROM readings
), spread AS (
    SELECT *, median(abs(test_value - test_median)) OVER (PARTITION BY test_name) AS test_mad
    FROM centred
)
SELECT *, 0.6745 * (test_value - test_median) / test_mad AS robust_z
FROM spread
WHERE test_mad > 0 AND abs(robust_z) > 3.5
