"""lakesync: replicate operational tables and request logs into lake tables.

Sub-packages:

* ``functions`` - column expressions: text casts, time parsing, path fields, JSON.
* ``operators`` - DataFrame transforms: column rules, change capture, merges, joins.
* ``sources`` - reading lake tables, landed JSON files and JDBC databases.
* ``sinks`` - publishing Parquet tables: snapshots, schema evolution, compaction.
* ``streaming`` - exactly-once file streams into bronze tables.
* ``plans`` - the silver build, replication and the reports.
* ``jobs`` - entry points taking a SparkSession and a folder of tables.
"""
