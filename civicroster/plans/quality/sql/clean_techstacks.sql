SELECT * REPLACE (trim(name, ' ') AS name), TIMESTAMP '2024-06-01' AS created_at
FROM filter_named_technologies
