"""End-to-end jobs over a folder of fleet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``ping_records``, ``log_lines``, ``ping_messages``, ``areas`` as Parquet) and
returns a DataFrame; jobs that must land data first write below the shared
work folder (see ``fleetlens.config``) and return what they wrote, read back.
Where a job's result can be stated in plain SQL, the module keeps that SQL
beside the job, and the tests compare the two.
"""
