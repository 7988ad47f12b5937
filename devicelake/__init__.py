"""devicelake: device telemetry on Spark.

Sensors publish JSON temperature readings to a message topic. devicelake decodes the
records, keeps one stored row per device and second (the last write wins), and answers
per-device questions over the stored rows with DataFrames and Spark SQL.

Sub-packages:

* ``functions`` — column functions: decoders, encoders, text cells and times.
* ``sources`` — topic records, the stored table and the other input tables.
* ``operators`` — DataFrame-to-DataFrame jobs (upserts, reports, sequences, models).
* ``plans`` — end-to-end jobs that read a folder of tables and return a result.
* ``streaming`` — Structured Streaming ingest and continuously maintained reports.
"""

__version__ = "0.1.0"
