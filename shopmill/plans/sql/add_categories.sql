WITH offers AS (
    FROM (VALUES (0, 1, 'Gaming', 'Video game accessories and consoles'),
                 (0, 2, 'Office', 'Furniture and stationery')) standing(source, place, name, description)
    UNION ALL
    SELECT 1, category_id, name[:50], description FROM legacy_categories WHERE length(rtrim(name, ' ')) <= 50
), firsts AS (
    FROM offers ANTI JOIN categories USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY source, place) = 1
)
FROM categories
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY source, place),
       name, description, true
FROM firsts
