SELECT * FROM (VALUES ('creatures', 1), ('types', 2), ('abilities', 3)) AS v(entity, load_order)
