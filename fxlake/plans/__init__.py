"""Jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the input tables, reads
them with their declared schemas, runs the operators and, where its output is a
table, writes it below the shared folder named by ``spark.checkpoint.dir`` and
returns the written table.
"""
