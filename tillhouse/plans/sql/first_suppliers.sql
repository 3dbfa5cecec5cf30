SELECT DISTINCT ON (supplier) dense_rank() OVER (ORDER BY supplier)::INTEGER AS supplier_id, supplier,
       supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country
FROM readings
WHERE supplier IS NOT NULL
ORDER BY supplier, id, supplier_contact, supplier_email, supplier_phone, supplier_address,
         supplier_country
