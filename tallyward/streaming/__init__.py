"""Structured Streaming jobs that incrementally update tables as files arrive in the feed folders.

Each job reads its feeds from `source`, writes its tables and checkpoints to `target`, and resumes from there on
restart. By default it processes all available files and returns its table; with a trigger `interval` such as
"1 minute" it keeps running. `files_per_batch` limits the size of a micro-batch.

No job sets a watermark: data that is months late still affects the financials, so it must not be dropped. State
is kept in RocksDB and in stored tables, so its size is not limited by executor memory. The number of RocksDB
partitions is fixed when a job first starts: `state_partitions`, or else the session's shuffle partitions. Stored
tables are range-partitioned by id, and a micro-batch reads only the partitions it affects.
"""
