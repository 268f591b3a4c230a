WITH checked AS (
    SELECT DISTINCT *,
           CASE
               WHEN order_id IS NULL THEN 'no_order'
               WHEN order_status IS NULL OR order_status NOT BETWEEN 1 AND 4 THEN 'bad_status'
               WHEN json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT'
                   THEN 'bad_payload'
           END AS reject_reason
    FROM order_feed
),
parsed AS (SELECT *, if(reject_reason IS NULL, payload, NULL)::JSON AS doc FROM checked)
SELECT message_id, order_id, order_status, event_at,
       if(json_type(doc, '$.till') = 'VARCHAR', doc ->> '$.till', NULL) AS till,
       if(json_type(doc, '$.shipment.carrier') = 'VARCHAR', doc ->> '$.shipment.carrier', NULL)
           AS carrier,
       if(json_type(doc, '$.shipment.parcels') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> '$.shipment.parcels' AS INT), NULL) AS parcels,
       reject_reason
FROM parsed
