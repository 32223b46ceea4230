SELECT * FROM clean_techstacks WHERE name = 'Accela'
