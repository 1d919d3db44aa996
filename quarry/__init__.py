"""quarry: PySpark jobs that turn messy public records into rankings, features and models.

Sub-packages:

* ``functions``  - column expressions (distances, kernels, parsing, seeded hashing).
* ``operators``  - reusable DataFrame -> DataFrame operators (counters, spatial joins,
  profiling, sampling, text, linear algebra, clustering, metrics).
* ``sources``    - readers and writers for the raw inputs (CSV weeks, keyed JSON,
  WAV audio, stored tracker pages).
* ``streaming``  - the incremental audio queue job.
* ``plans``      - the end-to-end jobs, one module per workload; every job is a
  function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so pandas UDFs and
    # grouped-map functions run on executors that do not have the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
