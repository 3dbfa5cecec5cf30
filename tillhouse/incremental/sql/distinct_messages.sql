SELECT DISTINCT * FROM sale_feed
