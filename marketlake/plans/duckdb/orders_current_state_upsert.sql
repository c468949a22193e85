, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY (CAST(order_approved_at IS NOT NULL AS INTEGER)
                  + CAST(order_delivered_carrier_date IS NOT NULL AS INTEGER)
                  + CAST(order_delivered_customer_date IS NOT NULL AS INTEGER)) DESC,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_status ASC NULLS LAST,
                 customer_id ASC NULLS LAST,
                 order_purchase_timestamp ASC NULLS LAST,
                 order_approved_at ASC NULLS LAST,
                 order_delivered_carrier_date ASC NULLS LAST,
                 order_delivered_customer_date ASC NULLS LAST,
                 order_estimated_delivery_date ASC NULLS LAST) AS rn
    FROM t_shop_orders
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM ranked WHERE rn = 1
