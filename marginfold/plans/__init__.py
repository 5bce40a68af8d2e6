"""Built-in batch jobs over the passenger tables.

Each job takes a SparkSession and an input directory and returns its main result. Jobs that write tables also
take an ``output_dir``. Where a result can be expressed in SQL, the matching ``*_sql`` module holds a DuckDB
reference query, and the tests compare the two.
"""
