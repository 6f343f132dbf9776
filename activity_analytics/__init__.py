"""Daily-active-device analytics for app-activity logs, built on PySpark.

The package turns raw collector uploads and topic records into typed launch and
event tables, keeps each device's first launch per local day (in batch and with
Structured Streaming), and reports daily and hourly active devices.

Layout:

* ``functions``  -- column expressions (JSON binding, form decoding, local time, hashing)
* ``operators``  -- ``DataFrame -> DataFrame`` transformations
* ``sources``    -- readers and writers for tables, topics, the archive and the detail store
* ``streaming``  -- restartable Structured Streaming jobs
* ``plans``      -- named queries ``(spark, data_dir) -> DataFrame`` over the stored tables
"""

__version__ = "0.1.0"
