SELECT record_id, patient_id, test_name, test_value, collection_date
FROM refined_labs
WHERE folded(test_name) = 'hba1c' AND test_value > 7
