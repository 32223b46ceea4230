SELECT a.place_id, above AS account_place_id, hops, external_crm_id
FROM ancestors a JOIN clean_customer_mappings m ON m.place_id = above AND customer_id = 'CustomerA'
QUALIFY 1 = row_number() OVER (PARTITION BY a.place_id ORDER BY hops, external_crm_id)
