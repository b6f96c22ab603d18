"""Sensor anomaly detection and drift monitoring on Spark.

Station readings (humidity, noise level, temperature) are decoded from topic
messages, scored by a versioned isolation-forest model, appended to a readings
table and watched for distribution drift. Every operator is a function from
DataFrames to a DataFrame; only model-sized data reaches the Spark driver.
"""

from stationwatch.config import FEATURES, READING_KEY

__all__ = ["FEATURES", "READING_KEY"]
