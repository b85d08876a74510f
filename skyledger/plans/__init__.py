"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write data also take an ``output`` directory. Rerunning with the same directory
resumes from the state stored there. By default, each run starts from scratch in a new directory
under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""
