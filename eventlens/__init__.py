"""eventlens: clickstream, payment, topic and metric analytics on Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame, so that
Catalyst plans it and the same code runs on a laptop or a large cluster.
"""

import sys

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle the package's functions and classes by value, so Python workers on any
    executor can run them without the package being installed there."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
