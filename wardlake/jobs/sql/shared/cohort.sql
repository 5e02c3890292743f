SELECT patient_id FROM readings WHERE test_name = 'hba1c' AND test_value > 7
INTERSECT
SELECT patient_id FROM retained
