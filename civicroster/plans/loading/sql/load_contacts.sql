SELECT * FROM clean_contacts
