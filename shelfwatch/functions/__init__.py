"""Column expressions. All of them run in the JVM and none raises on malformed input."""

from pyspark.sql import Column

ColumnOrName = Column | str
