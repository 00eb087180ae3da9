-- Order fact with one row per order: distinct lines, latest review, first payment.
WITH li AS (SELECT order_id, COUNT(order_item_id) AS n_items, SUM(price) AS revenue,
                   SUM(freight_value) AS freight_revenue, SUM(price + freight_value) AS gmv, AVG(price) AS avg_item_price
            FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
rv AS (SELECT order_id, review_score FROM (
         SELECT order_id, review_score, ROW_NUMBER() OVER (PARTITION BY order_id
                ORDER BY review_creation_date DESC NULLS LAST, review_id, review_score NULLS LAST) AS rn
         FROM reviews) WHERE rn = 1),
py AS (SELECT order_id, payment_type, payment_installments FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                ORDER BY payment_sequential, payment_type, payment_installments) AS rn
         FROM payments) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp::DATE AS order_date, o.order_delivered_customer_date::DATE AS delivered_date,
       o.order_estimated_delivery_date::DATE AS estimated_date,
       date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS actual_delivery_days,
       date_diff('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS delivery_delta_days,
       COALESCE(li.n_items, 0) AS item_count, li.revenue, li.freight_revenue, li.gmv, li.avg_item_price,
       rv.review_score, py.payment_type, py.payment_installments
FROM shop_orders o LEFT JOIN li ON o.order_id = li.order_id
LEFT JOIN rv ON o.order_id = rv.order_id LEFT JOIN py ON o.order_id = py.order_id
