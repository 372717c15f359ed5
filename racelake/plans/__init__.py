"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

The data directory is an archive (see ``sources.archive``) or a lakehouse created by ``build_lakehouse``. Jobs that
read ``constructor_links``, ``csv_lines`` or timestamped ``lap_times`` expect those archive tables in it.
Jobs that publish tables take an ``out_dir``, which defaults to a new directory in the shared work area. A replay
always uses a new directory, since reusing an earlier replay's checkpoint would double-count every lap.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""
