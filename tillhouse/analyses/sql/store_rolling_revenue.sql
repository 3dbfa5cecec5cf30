SELECT store.name AS store_name, store.city, trading.day AS sale_date,
       (sum(total) FILTER (sales.day = trading.day))::DOUBLE AS day_revenue,
       (sum(total) FILTER (sales.day > trading.day - 7))::DOUBLE AS revenue_7d,
       (sum(total) FILTER (sales.day > trading.day - 28))::DOUBLE AS revenue_28d,
       (sum(total) FILTER (sales.year = year(trading.day)))::DOUBLE AS revenue_to_date
FROM (SELECT DISTINCT store, day FROM sales) AS trading JOIN sales USING (store)
WHERE sales.day <= trading.day
GROUP BY ALL
