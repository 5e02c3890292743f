SELECT file_path, item ->> 'patientID' AS patientid,
       from_json(item -> 'name', '{"given": "VARCHAR", "family": "VARCHAR"}') AS name,
       item ->> 'gender' AS gender, item ->> 'birthDate' AS birthdate,
       from_json(
           item -> 'contact',
           '{"phone": "VARCHAR", "address": {"city": "VARCHAR", "postcode": "VARCHAR"}}'
       ) AS contact,
       try_strptime(item ->> 'received_at', '%Y-%m-%d %H:%M:%S') AS received_at
FROM (
    SELECT file_path, unnest(document -> '$[*]') AS item
    FROM delivered_json
    WHERE regexp_full_match(file_path, '[^/]*/site_beta_patients\.([^/]*\.)?json')
)
