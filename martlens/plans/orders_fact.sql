-- Order fact with the source's fan-out: lines, reviews and payments joined before grouping.
SELECT o.order_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp::DATE AS order_date, o.order_delivered_customer_date::DATE AS delivered_date,
       o.order_estimated_delivery_date::DATE AS estimated_date,
       date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS actual_delivery_days,
       date_diff('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS delivery_delta_days,
       COUNT(i.order_item_id) AS item_count, SUM(i.price) AS revenue, SUM(i.freight_value) AS freight_revenue,
       SUM(i.price + i.freight_value) AS gmv, AVG(i.price) AS avg_item_price,
       r.review_score, p.payment_type, p.payment_installments
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
LEFT JOIN reviews r ON o.order_id = r.order_id
LEFT JOIN payments p ON o.order_id = p.order_id
GROUP BY ALL
