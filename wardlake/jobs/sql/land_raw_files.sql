SELECT file_path, modified_at, octet_length(file_bytes) AS size_bytes,
       sha256(file_bytes) AS sha256_checksum
FROM landing_files
WHERE len(string_split(file_path, '/')) = 2
