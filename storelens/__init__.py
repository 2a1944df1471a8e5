"""storelens: retail sales analytics on Spark.

Reads dated batches of store sales and their dimensions, joins them into a
sales report, publishes that report as files and as keyed framed-Avro
messages, reads the messages back with checkpointed recovery, and runs
relational, window, streaming, text, graph and machine-learning jobs over the
same tables. Every job is a DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
