SELECT * REPLACE (
    as_number(test_value) AS test_value,
    as_number(reference_range_low) AS reference_range_low,
    as_number(reference_range_high) AS reference_range_high
)
FROM clean_labs
