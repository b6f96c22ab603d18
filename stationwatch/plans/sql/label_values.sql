-- Distinct instances of the brokers' messages-in series.
SELECT DISTINCT instance FROM metric_samples
WHERE metric = 'broker_topic_messages_in_total' AND coalesce(job, '') = 'brokers'
