WITH sightings AS (
    SELECT customer_id, 0 AS batch, NULL AS changed_at, NULL AS update_id, 'I' AS change_kind,
           email, city, state_code
    FROM shop_customers
    UNION ALL
    SELECT customer_id, if(received_at < '2024-01-01', 1, 2), changed_at, update_id, change_kind,
           email, city, state_code
    FROM customer_updates
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY changed_at NULLS FIRST, update_id) AS turn FROM sightings
)
SELECT customer_id, row_number() OVER (ORDER BY min(batch), customer_id) AS customer_key,
       last(email ORDER BY turn) FILTER (change_kind <> 'D') AS email,
       last(city ORDER BY turn) FILTER (change_kind <> 'D') AS city,
       last(state_code ORDER BY turn) FILTER (change_kind <> 'D') AS state_code,
       last(change_kind ORDER BY turn) = 'D' AS is_deleted
FROM ordered
GROUP BY customer_id
