, located AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM t_geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1
), buyers AS (
    SELECT customer_zip_code_prefix AS zip, count(DISTINCT customer_unique_id) AS buyers FROM t_customers GROUP BY 1
), far AS (
    SELECT b.zip, s.seller_id,
           2 * 6371 * asin(sqrt(least(1, sin((q.lat - p.lat) / 2) ** 2 + cos(p.lat) * cos(q.lat) * sin((q.lng - p.lng) / 2) ** 2))) AS km
    FROM buyers b JOIN located p ON b.zip = p.zip
    CROSS JOIN t_sellers s JOIN located q ON s.seller_zip_code_prefix = q.zip
)
SELECT b.zip AS zip_prefix, b.buyers, count(f.km) FILTER (WHERE f.km <= 100) AS sellers_100km,
       arg_min(f.seller_id, (f.km, f.seller_id)) AS nearest_seller_id, min(f.km) AS nearest_km
FROM buyers b JOIN located p ON b.zip = p.zip LEFT JOIN far f ON f.zip = b.zip
GROUP BY 1, 2
