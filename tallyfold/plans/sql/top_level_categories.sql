SELECT *, (parent_id IS NOT NULL)::BIGINT AS level
FROM categories
WHERE parent_id IS NULL OR parent_id IN (SELECT id FROM categories WHERE parent_id IS NULL)
