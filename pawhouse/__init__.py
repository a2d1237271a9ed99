"""pawhouse: a pet-shop retail sales warehouse on Apache Spark.

Flat, denormalised sales exports are ingested under an explicit schema, split
into eight dimensions and a sales fact with deterministic surrogate keys,
loaded by upsert and idempotent append, checked for data-quality violations,
and summarised into six reporting marts. Every step is a DataFrame plan that
Spark distributes; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
