SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id, first_name, last_name, city, state_code
FROM shop_customers
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown'
