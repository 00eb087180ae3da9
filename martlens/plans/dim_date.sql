-- Calendar spine from the first to the last purchase date with calendar attributes.
WITH b AS (SELECT MIN(order_purchase_timestamp::DATE) AS lo, MAX(order_purchase_timestamp::DATE) AS hi
           FROM shop_orders),
s AS (SELECT CAST(d AS DATE) AS date FROM b, range(b.lo::TIMESTAMP, b.hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(dayofweek(date) AS INTEGER) AS day_of_week, strftime(date, '%B') AS month_name,
       strftime(date, '%A') AS day_name, dayofweek(date) IN (0, 6) AS is_weekend,
       month(date) IN (11, 12, 1) AS is_peak_season
FROM s
