SELECT * FROM techstacks WHERE trim(name, ' ') <> ''
