"""callstar: Spark jobs for telecom call detail records (CDRs).

The library profiles raw CDR batches, cleans, validates and enriches them,
loads them to CSV and relational sinks, ingests the switches' daily CSV
deliveries (batch and streaming), merges corrections into the landed call
table, builds a star schema of seven dimensions and one fact table, audits
its keys and answers customer, revenue, traffic and signal questions.

Every operator is a function of DataFrames and Columns built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
