, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY (CAST(order_approved_at IS NOT NULL AS INTEGER)
                  + CAST(order_delivered_carrier_date IS NOT NULL AS INTEGER)
                  + CAST(order_delivered_customer_date IS NOT NULL AS INTEGER)) DESC,
                 order_delivered_customer_date DESC NULLS LAST, order_status, customer_id,
                 order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
                 order_delivered_carrier_date NULLS LAST, order_estimated_delivery_date) AS rn
    FROM t_shop_orders
), moments AS (
    SELECT order_id, unnest([order_purchase_timestamp, order_approved_at,
                             order_delivered_carrier_date, order_delivered_customer_date]) AS at,
           unnest([1, 2, 3, 4]) AS stage
    FROM ranked WHERE rn = 1
), reached AS (
    -- The furthest stage at every moment at which something happened.
    SELECT m.order_id, m.at, max(o.stage) AS stage
    FROM moments m JOIN moments o ON m.order_id = o.order_id AND o.at <= m.at
    GROUP BY 1, 2
), entered AS (
    SELECT order_id, stage, min(reached.at) AS valid_from FROM reached GROUP BY 1, 2
)
SELECT order_id, ['purchased', 'approved', 'shipped', 'delivered'][stage] AS stage, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM entered
