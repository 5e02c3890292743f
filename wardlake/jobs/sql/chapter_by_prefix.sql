SELECT record_id, patient_id, icd10_code, coalesce((
    SELECT arg_min(chapter, line_no) FROM icd10_prefixes WHERE starts_with(icd10_code, code_prefix)
), 'unknown') AS chapter
FROM clean_diagnoses
