-- Records whose payload an earlier offset of the same partition already has.
WITH firsts AS (
  SELECT *, min(partition_offset) OVER (PARTITION BY topic, topic_partition, payload) AS first_offset
  FROM sensor_messages WHERE payload IS NOT NULL
)
SELECT ingest_id, topic, topic_partition, partition_offset, broker_time, first_offset
FROM firsts WHERE partition_offset > first_offset
