"""Complete reports.  Each takes a SparkSession and the folder holding the
input tables (one ``<name>.parquet`` per table) and returns a DataFrame.
Where plain SQL can state the result, the SQL sits beside the job as a
constant named for what it computes; the tests compare the two."""
