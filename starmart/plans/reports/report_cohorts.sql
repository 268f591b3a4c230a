WITH visits AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS months_since
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month,
                                               (SELECT max(order_month) FROM visits))))
               AS months_since
    FROM visits
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_month, months_since)
GROUP BY 1, 2, 3
