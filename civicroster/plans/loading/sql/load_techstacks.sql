SELECT * FROM clean_techstacks
