-- Every topic record once, unchanged.
SELECT ingest_id, topic, topic_partition, partition_offset, broker_time, msg_key, payload FROM sensor_messages
