SELECT supplier_id, supplier_name FROM suppliers s
WHERE EXISTS (SELECT 1 FROM products p WHERE p.supplier_id = s.supplier_id AND price < 20)
