"""Structured Streaming monitors over the message feed.

Sources (``sources``) read message records from Kafka or from a folder of
message files; sinks (``sinks``) land every micro-batch in its own folder so a
replayed batch is recognised and skipped; monitors (``monitors``), validation
(``validation``) and scoring (``scoring``) reuse the batch operators of
``fleetlens.operators`` on streaming DataFrames.
"""
