"""Composable ``DataFrame -> DataFrame`` operators over typed pings.

They are plain DataFrame expressions, so Catalyst pushes their filters into
Parquet scans, prunes unused columns and plans partial (map-side)
aggregation; the same functions apply to streaming DataFrames.
"""
