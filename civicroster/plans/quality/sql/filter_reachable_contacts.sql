SELECT * FROM contacts WHERE trim(emails, ' ') <> '' OR regexp_matches(phone, '[0-9+]')
