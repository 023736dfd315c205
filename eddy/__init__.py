"""eddy: event analytics on Spark DataFrames and Structured Streaming.

The library is a set of plain functions from DataFrames to DataFrames:

* ``eddy.sources``    typed readers and parsers for files and message-queue feeds
* ``eddy.functions``  column expressions (string hashes, splitting, number text)
* ``eddy.operators``  windows, rankings, running aggregates, joins, detectors
* ``eddy.streaming``  continuous forms and stateful processors
* ``eddy.sinks``      durable tables, upserts, key-value and search-index writers
* ``eddy.plans``      the shop, sensor, login, order and feed jobs built from them
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers inside the task closures.

    Pandas UDFs and grouped maps defined here then run on executors that do not
    have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
