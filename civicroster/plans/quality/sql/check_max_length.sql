SELECT * FROM clean_contacts
WHERE list_max([
  length(rtrim(text, ' '))
  FOR text IN [contact_id, place_id, first_name, last_name, emails, phone, url, title, department]
]) > 255
