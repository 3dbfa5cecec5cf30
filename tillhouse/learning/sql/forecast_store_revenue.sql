-- With one level for each calendar month, the common slope is that of revenue on position once
-- each month's mean position is taken off. The positions are then -12, 0 and 12 for every month.
WITH history AS (
    SELECT store, month, 12 * (year - 2022) AS position, coalesce(total, 0)::DECIMAL(28, 6) AS amount
    FROM sales WHERE store IS NOT NULL AND year BETWEEN 2021 AND 2023
), fitted AS (
    SELECT store, calendar.month, sum(position * amount)::DOUBLE / (24 * 12 * 12) AS slope,
           coalesce(sum(amount) FILTER (history.month = calendar.month), 0)::DOUBLE / 3 + 24 * slope AS forecast
    FROM history, unnest(range(1, 13)) AS calendar (month)
    GROUP BY store, calendar.month
)
SELECT store.name AS store_name, store.city, month::INTEGER AS month,
       if(abs(slope) < 1e-8, 0, slope) AS monthly_trend,
       if(abs(forecast) < 1e-8, 0, forecast) AS forecast_revenue
FROM fitted
