"""rowsmith: composable PySpark operators and ready-made jobs for text and delimited-record ETL.

Everything is expressed with the DataFrame API so that Catalyst plans it and Tungsten runs it:
operators are plain ``DataFrame -> DataFrame`` functions, jobs compose them, and reading and
writing stay at the edges.
"""

__version__ = "0.1.0"
