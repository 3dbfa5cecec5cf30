SELECT supplier_id, supplier.name, COLUMNS('^supplier_(contact|email|phone|address)$') AS "\1",
       supplier.city, supplier_country AS country
FROM first_suppliers
