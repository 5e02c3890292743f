SELECT DISTINCT filled(patientid) AS patientid, filled(gender) AS gender,
       filled(birthdate) AS birthdate, received_at, filled(name.given) AS name_given,
       filled(name.family) AS name_family, filled(contact.phone) AS contact_phone,
       filled(contact.address.city) AS contact_address_city,
       filled(contact.address.postcode) AS contact_address_postcode
FROM site_beta_patients
