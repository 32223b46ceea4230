SELECT * EXCLUDE (feed) FROM contact_versions WHERE feed = 'contacts'
