SELECT patient_id, site, birth_date, age FROM aged_master WHERE age IS NULL OR age < 0 OR age > 120
