"""Jobs and reports over a folder of the service's tables.

Every public function here takes ``(spark, tables_dir, ...)``, reads the
tables it needs with their declared schemas and returns a DataFrame. Jobs that
publish or store state write under a fresh folder of the session's shared
root (``spark.checkpoint.dir``) and return what they wrote, read back.

Constants ending in ``_SQL`` state a report's result in DuckDB SQL over the
same tables registered as views; the tests compare the two.
"""
