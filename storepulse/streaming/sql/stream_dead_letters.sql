SELECT message_id, hub_partition, body,
       CASE WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty_body'
            WHEN is_malformed THEN 'not_json_object' ELSE 'no_order_id' END AS reason
FROM parsed_messages
WHERE order_id IS NULL
