SELECT * EXCLUDE (hub_partition, body)
FROM parsed_messages
