"""Readers and decoders for the fleet's three raw feeds.

* landed CSV with a header (``pings``),
* headerless daily log files (``logs``),
* message-bus records holding JSON bodies (``messages``),

plus landing typed pings once into date-partitioned Parquet (``landing``).
"""
