"""riskbook: loan-portfolio profiling and risk segmentation on Spark.

The library reads a lender's loan extract and the credit-bureau report for its
debtors, types and cleans them, reports on their quality and distributions,
prepares outlier-resistant features, groups loans into risk segments with a
distributed, seeded k-means, scores and validates the segments, and publishes
a typed 22-column reporting table.

Every operator is a function from DataFrames (or a SparkSession and a data
folder) to a DataFrame, built from Spark SQL expressions so that Catalyst can
prune, push down and pipeline the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so tasks that
    run library code (``mapInPandas`` kernels) work on executors where the
    package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
