"""Built-in jobs for the retail source.

Each job takes a SparkSession and the source directory and returns a DataFrame. Jobs that write
tables accept output locations as extra arguments and default to a new scratch directory.
If a job's result can be expressed in plain SQL, a reference `.sql` file named after the job is
stored alongside it; the tests run it in DuckDB and compare the results.
"""
