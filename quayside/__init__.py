"""Spark-native jobs for message feeds, deal records, socket lines, tagged hosts and text.

The package is organised the way a Spark job is: ``sources`` read feeds and
tables, ``functions`` are column expressions, ``operators`` are
``DataFrame -> DataFrame`` transforms, ``plans`` compose them into named
batch jobs over stored tables, ``streaming`` runs the same transforms as
restartable Structured Streaming queries, and ``sinks`` write results out.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
