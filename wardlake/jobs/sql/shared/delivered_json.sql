SELECT file_path, try(CAST(ltrim(decode(file_bytes), chr(65279)) AS JSON)) AS document
FROM landing_files
WHERE ends_with(file_path, '.json')
