-- Typed orders with calendar-day delivery duration and delay against the estimate.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
       order_delivered_carrier_date AS dispatched_at, order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_at,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS actual_delivery_days,
       date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE) AS delivery_delta_days
FROM shop_orders
