SELECT seller_id, COLUMNS('^seller_(.*name|email|country|postal_code)$') AS "\1" FROM first_sellers
