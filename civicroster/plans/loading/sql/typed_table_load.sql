SELECT * EXCLUDE (feed) FROM contact_versions
