SELECT cluster_id, cluster_size,
  first(place_id ORDER BY created_at DESC, place_id DESC) FILTER (trim(place_id, ' ') <> '') AS place_id,
  first(first_name ORDER BY created_at DESC, first_name DESC) FILTER (trim(first_name, ' ') <> '')
    AS first_name,
  first(last_name ORDER BY created_at DESC, last_name DESC) FILTER (trim(last_name, ' ') <> '')
    AS last_name,
  first(emails ORDER BY created_at DESC, emails DESC) FILTER (emails <> '') AS emails,
  first(phone ORDER BY created_at DESC, phone DESC) FILTER (phone <> '') AS phone,
  first(title ORDER BY created_at DESC, title DESC) FILTER (trim(title, ' ') <> '') AS title,
  min(created_at) AS first_created_at
FROM clean_contacts JOIN contact_identity_clusters USING (contact_id)
GROUP BY cluster_id, cluster_size
