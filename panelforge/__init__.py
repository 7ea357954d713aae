"""panelforge: market-panel research on Spark DataFrames.

The library turns raw vendor and exchange feeds into a clean, calendar-aligned
daily panel, computes time-series and cross-sectional factors on it, joins
point-in-time fundamentals without look-ahead, prepares training sets, fits
and scores models, and reports on signals, risk, costs and portfolios.

Layout:

* ``functions``  - ``Column -> Column`` helpers (safe division, ranks, symbols).
* ``sources``    - explicit-schema readers and the ingestion / storage jobs.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - named jobs that read a data folder and chain operators.
* ``streaming``  - Structured Streaming versions of the tick jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value into Python workers.

    Grouped Arrow UDFs reference module-level functions; shipping them by
    value means executors do not need the package installed on their path.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError, AttributeError):
        pass


_ship_with_closures()
