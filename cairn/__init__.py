"""cairn: route, split and tracker analytics for trail races on Apache Spark.

The package is organised by role:

* ``sources``   - readers and loaders that turn raw tables into clean ones
                  (results, routes, aid stations, race editions, elevation grids)
                  and the sinks that write them.
* ``functions`` - Column helpers: text-to-duration and text-to-instant parsing,
                  rounding and number formatting, planar geometry formulas.
* ``operators`` - keyed DataFrame operators: line measures, linear referencing,
                  nearest-point search, trajectories, closest approach, splits
                  and pace charts.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
                  returning a DataFrame.
* ``streaming`` - jobs that follow the tracker feed and keep their tables up to date.
* ``llm``       - operators that prepare language-model training text; nothing else uses them.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this package's pandas functions without installing it.

    Functions handed to ``applyInPandas`` are pickled with their code, so executors need
    no copy of the package on their path. Installing the package (or ``--py-files``)
    works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
