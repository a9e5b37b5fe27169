SELECT category_id, name,
       (category_id IN (SELECT category_id FROM products)) IS FALSE AS deleted,
       (category_id IN (SELECT category_id FROM products)) IS NOT TRUE AS deleted_lenient
FROM categories
