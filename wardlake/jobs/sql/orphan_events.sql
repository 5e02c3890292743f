SELECT dataset, patient_id, count(*) AS row_count,
       upper(stripped(patient_id)) IN (SELECT patient_id FROM master) AS repairable
FROM event_ids
WHERE patient_id NOT IN (SELECT patient_id FROM master)
GROUP BY dataset, patient_id
