-- Freight as a share of total line value per customer_id.
SELECT o.customer_id, ROUND(SUM(i.freight_value) / NULLIF(SUM(i.price + i.freight_value), 0), 4) AS freight_to_revenue_ratio
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' GROUP BY o.customer_id
