FROM categories WHERE parent_id IS NULL
