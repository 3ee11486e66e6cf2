"""fleetlens: Spark-native analytics for vehicle GPS telemetry.

The package turns raw position reports of a bus fleet (landed CSV rows, daily
log files and message-bus records) into typed pings, and computes speed
reports, grid hot spots, windowed monitors and speed/congestion models on top
of them.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's public DataFrame API, so the same code serves batch tables and
Structured Streaming queries.

Layout:

* ``fleetlens.functions``  column expressions (parsing, grid snapping, time keys)
* ``fleetlens.sources``    readers and decoders for the three raw forms
* ``fleetlens.operators``  cleaning, scoping, statistics, cells, windows, areas
* ``fleetlens.plans``      end-to-end jobs over a folder of tables
* ``fleetlens.ml``         features, speed regression, congestion classifiers
* ``fleetlens.streaming``  monitors, sinks and stream scoring
"""

__version__ = "0.1.0"
