"""pollwise: table lifecycle helpers and analytics over Spark job records.

The package has five parts:

* ``sources``    readers for the raw record tables (polls, listings, log fetches, requests)
* ``functions``  column expressions shared by the jobs (state cleaning, owner fallbacks,
                 integer reading, log levels, UTC calendar buckets)
* ``operators``  DataFrame transformations, one per analysis
* ``streaming``  Structured Streaming jobs with checkpoints and keyed upserts
* ``plans``      named end-to-end jobs that read a folder of tables and return a DataFrame

Every operator is built from Spark's DataFrame API, so Catalyst plans it and the work runs
on executors; nothing is collected to the driver.
"""

__version__ = "0.1.0"
