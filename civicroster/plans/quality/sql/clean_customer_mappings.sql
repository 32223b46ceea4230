SELECT *, TIMESTAMP '2024-06-01' AS created_at FROM filter_complete_mappings
