SELECT record_id, patient_id, test_name, as_number(test_value) AS test_value, collection_date,
       received_at
FROM (
    SELECT * FROM clean_labs
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY (received_at, test_value, patient_id, test_name, collection_date) DESC
    ) = 1
)
