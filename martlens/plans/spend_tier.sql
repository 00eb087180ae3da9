-- Spend tier of each customer_id from total delivered spend (cuts 80, 130, 150).
WITH rev AS (SELECT o.customer_id, o.order_id, SUM(i.price) AS revenue
             FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
             WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
             GROUP BY o.customer_id, o.order_id),
m AS (SELECT customer_id, ROUND(SUM(revenue), 2) AS monetary FROM rev GROUP BY customer_id)
SELECT customer_id, monetary,
       CASE WHEN monetary < 80 THEN 'low' WHEN monetary < 130 THEN 'mid-low' WHEN monetary < 150 THEN 'mid' ELSE 'high' END AS spend_tier
FROM m
