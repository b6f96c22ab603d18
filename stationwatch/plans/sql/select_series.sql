-- Bytes-in samples of the brokers job on station topics with a non-empty instance.
SELECT metric, job, instance, topic, ts, value FROM metric_samples
WHERE metric = 'broker_topic_bytes_in_total' AND coalesce(job, '') = 'brokers'
  AND regexp_full_match(coalesce(topic, ''), 'station-.*') AND coalesce(instance, '') <> ''
