SELECT * FROM clean_contacts WHERE contains(lower(title), 'finance')
