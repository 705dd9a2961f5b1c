"""Change streams of a used-vehicle marketplace turned into data products, on Apache Spark.

Subpackages: ``sources`` (reading tables, files, databases and topics), ``functions`` (column
expressions), ``operators`` (generic DataFrame operators), ``plans`` (the marketplace jobs) and
``streaming`` (Structured Streaming maintainers and jobs).
"""

__version__ = "0.1.0"
