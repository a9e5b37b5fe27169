WITH merged AS (${upsert_stock}),
repriced AS (WITH products AS (FROM merged) FROM (${reprice_by_category})),
restocked AS (WITH products AS (FROM repriced) FROM (${restock}))
SELECT product_id, n.sku, if(o.sku IS NULL, 'inserted', 'updated') AS change_kind,
       o.price AS old_price, n.price AS new_price, o.stock::BIGINT AS old_stock, n.stock AS new_stock,
       CASE WHEN o.sku IS NOT NULL THEN concat_ws(',',
           if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL),
           if(o.price <> n.price, 'price', NULL),
           if(o.stock <> n.stock, 'stock', NULL))
       END AS changed_columns
FROM (FROM restocked EXCEPT FROM products) n LEFT JOIN products o USING (product_id)
