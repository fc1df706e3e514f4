"""Cleaning and analysis of retail sales transactions on Apache Spark.

* ``functions``: column expressions.
* ``sources``: readers and writers for tables, CSV files and JSON records.
* ``operators`` and ``models``: DataFrame transformations.
* ``plans`` and ``streaming``: end-to-end jobs over a directory of tables.
"""

__version__ = "0.1.0"
