WITH slips AS (
    SELECT DISTINCT slip_id, order_id, product_id, trim(returned_on, ' ') AS day,
           trim(quantity, ' ') AS quantity, trim(refund, ' ') AS refund, trim(reason, ' ') AS reason
    FROM return_slips
)
SELECT slip_id, order_id, product_id,
       CASE
           WHEN day SIMILAR TO '\d{4}-\d\d-\d\d' AND day NOT LIKE '0000%'
               THEN try_strptime(day, '%Y-%m-%d')
           WHEN day SIMILAR TO '\d\d\.\d\d\.\d{4}' AND day NOT LIKE '%0000'
               THEN try_strptime(day, '%d.%m.%Y')
       END::DATE AS return_date,
       CASE WHEN quantity SIMILAR TO '-?\d{1,9}' THEN quantity::INT END AS units,
       CASE
           WHEN refund SIMILAR TO '-?\d{1,10}([.,]\d\d?)?'
               THEN replace(refund, ',', '.')::DECIMAL(12, 2)
       END AS refund_amount,
       coalesce(nullif(lower(reason), ''), 'unknown') AS return_reason
FROM slips
