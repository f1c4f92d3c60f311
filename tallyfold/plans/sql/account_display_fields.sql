SELECT id, coalesce(name, 'Sin nombre') AS display_name, number::VARCHAR AS number_text
FROM accounts
