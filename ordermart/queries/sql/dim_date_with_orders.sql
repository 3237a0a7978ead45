SELECT date_key, dayname(date_key) AS day_of_week, week(date_key) AS week_number,
       month(date_key) AS month, monthname(date_key) AS month_name, quarter(date_key) AS quarter,
       year(date_key) AS year, isodow(date_key) > 5 AS is_weekend, count(order_id) AS order_count
FROM (SELECT DATE '2023-01-01' + day_no::INT AS date_key FROM range(1461) AS days(day_no))
LEFT JOIN fact_orders ON (created_at AT TIME ZONE 'UTC')::DATE = date_key
GROUP BY ALL
