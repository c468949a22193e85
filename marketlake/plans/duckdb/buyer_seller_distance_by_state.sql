, loc AS (
    SELECT geolocation_zip_code_prefix AS zip,
           avg(geolocation_lat) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS lat,
           avg(geolocation_lng) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS lng
    FROM t_geolocation GROUP BY 1
), r AS (
    SELECT c.customer_state, s.seller_state,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(sl.lat) - radians(cl.lat)) / 2), 2)
               + cos(radians(cl.lat)) * cos(radians(sl.lat)) * pow(sin((radians(sl.lng) - radians(cl.lng)) / 2), 2)))) AS km
    FROM t_order_items i
    JOIN t_shop_orders o ON i.order_id = o.order_id
    JOIN t_customers c ON o.customer_id = c.customer_id
    JOIN t_sellers s ON i.seller_id = s.seller_id
    JOIN loc cl ON c.customer_zip_code_prefix = cl.zip
    JOIN loc sl ON s.seller_zip_code_prefix = sl.zip
    WHERE cl.lat IS NOT NULL AND cl.lng IS NOT NULL AND sl.lat IS NOT NULL AND sl.lng IS NOT NULL
), g AS (
    SELECT customer_state, count(*) AS items, avg(km) AS km,
           count(*) FILTER (WHERE seller_state = customer_state) AS same
    FROM r GROUP BY 1
)
SELECT customer_state, CAST(items AS BIGINT) AS items, round(km, 1) AS avg_km,
       CAST((2 * same * 100 * 100 + items) // (2 * items) AS DOUBLE) / 100 AS share_same_state_pct
FROM g
