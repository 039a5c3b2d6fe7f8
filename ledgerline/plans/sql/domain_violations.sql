-- Values breaking the declared rules: required, unsigned range and text length.
WITH checks AS (
    SELECT 'product' AS table_name, id, _v, [
        CASE WHEN id IS NULL THEN {'c': 'id', 'r': 'required'} END,
        CASE WHEN _v IS NULL THEN {'c': '_v', 'r': 'required'} END,
        CASE WHEN created IS NULL THEN {'c': 'created', 'r': 'required'} END,
        CASE WHEN updated IS NULL THEN {'c': 'updated', 'r': 'required'} END,
        CASE WHEN name IS NULL THEN {'c': 'name', 'r': 'required'} END,
        CASE WHEN multiplier IS NULL THEN {'c': 'multiplier', 'r': 'required'} END,
        CASE WHEN id < 0 OR id > 4294967295 THEN {'c': 'id', 'r': 'range'} END,
        CASE WHEN _v < 0 OR _v > 4294967295 THEN {'c': '_v', 'r': 'range'} END,
        CASE WHEN parent_id < 0 OR parent_id > 4294967295 THEN {'c': 'parent_id', 'r': 'range'} END,
        CASE WHEN multiplier < 0 OR isnan(multiplier) THEN {'c': 'multiplier', 'r': 'range'} END,
        CASE WHEN length(name) > 255 THEN {'c': 'name', 'r': 'length'} END
    ] AS v FROM product
    UNION ALL
    SELECT 'price', id, _v, [
        CASE WHEN id IS NULL THEN {'c': 'id', 'r': 'required'} END,
        CASE WHEN _v IS NULL THEN {'c': '_v', 'r': 'required'} END,
        CASE WHEN created IS NULL THEN {'c': 'created', 'r': 'required'} END,
        CASE WHEN updated IS NULL THEN {'c': 'updated', 'r': 'required'} END,
        CASE WHEN product_id IS NULL THEN {'c': 'product_id', 'r': 'required'} END,
        CASE WHEN date IS NULL THEN {'c': 'date', 'r': 'required'} END,
        CASE WHEN price_in_cents IS NULL THEN {'c': 'price_in_cents', 'r': 'required'} END,
        CASE WHEN id < 0 OR id > 4294967295 THEN {'c': 'id', 'r': 'range'} END,
        CASE WHEN _v < 0 OR _v > 4294967295 THEN {'c': '_v', 'r': 'range'} END,
        CASE WHEN product_id < 0 OR product_id > 4294967295 THEN {'c': 'product_id', 'r': 'range'} END,
        CASE WHEN price_in_cents < 0 OR price_in_cents > 4294967295 THEN {'c': 'price_in_cents', 'r': 'range'} END
    ] FROM price
    UNION ALL
    SELECT 'purchase', id, _v, [
        CASE WHEN id IS NULL THEN {'c': 'id', 'r': 'required'} END,
        CASE WHEN _v IS NULL THEN {'c': '_v', 'r': 'required'} END,
        CASE WHEN created IS NULL THEN {'c': 'created', 'r': 'required'} END,
        CASE WHEN updated IS NULL THEN {'c': 'updated', 'r': 'required'} END,
        CASE WHEN product_id IS NULL THEN {'c': 'product_id', 'r': 'required'} END,
        CASE WHEN date IS NULL THEN {'c': 'date', 'r': 'required'} END,
        CASE WHEN quantity IS NULL THEN {'c': 'quantity', 'r': 'required'} END,
        CASE WHEN total_price_in_cents IS NULL THEN {'c': 'total_price_in_cents', 'r': 'required'} END,
        CASE WHEN included_costs_in_cents IS NULL THEN {'c': 'included_costs_in_cents', 'r': 'required'} END,
        CASE WHEN id < 0 OR id > 4294967295 THEN {'c': 'id', 'r': 'range'} END,
        CASE WHEN _v < 0 OR _v > 4294967295 THEN {'c': '_v', 'r': 'range'} END,
        CASE WHEN product_id < 0 OR product_id > 4294967295 THEN {'c': 'product_id', 'r': 'range'} END,
        CASE WHEN quantity < 0 OR quantity > 4294967295 THEN {'c': 'quantity', 'r': 'range'} END,
        CASE WHEN total_price_in_cents < 0 OR total_price_in_cents > 4294967295 THEN {'c': 'total_price_in_cents', 'r': 'range'} END,
        CASE WHEN included_costs_in_cents < 0 OR included_costs_in_cents > 4294967295 THEN {'c': 'included_costs_in_cents', 'r': 'range'} END
    ] FROM purchase
    UNION ALL
    SELECT 'person', id, _v, [
        CASE WHEN id IS NULL THEN {'c': 'id', 'r': 'required'} END,
        CASE WHEN _v IS NULL THEN {'c': '_v', 'r': 'required'} END,
        CASE WHEN created IS NULL THEN {'c': 'created', 'r': 'required'} END,
        CASE WHEN updated IS NULL THEN {'c': 'updated', 'r': 'required'} END,
        CASE WHEN family_name IS NULL THEN {'c': 'family_name', 'r': 'required'} END,
        CASE WHEN id < 0 OR id > 4294967295 THEN {'c': 'id', 'r': 'range'} END,
        CASE WHEN _v < 0 OR _v > 4294967295 THEN {'c': '_v', 'r': 'range'} END,
        CASE WHEN length(family_name) > 50 THEN {'c': 'family_name', 'r': 'length'} END,
        CASE WHEN length(given_name) > 50 THEN {'c': 'given_name', 'r': 'length'} END,
        CASE WHEN length(middle_name) > 50 THEN {'c': 'middle_name', 'r': 'length'} END
    ] FROM person
)
SELECT DISTINCT table_name, id, _v, x.c AS column_name, x.r AS rule
FROM (SELECT table_name, id, _v, unnest(list_filter(v, lambda e: e IS NOT NULL)) AS x FROM checks)
