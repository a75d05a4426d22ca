"""tessera: versioned tile-catalog analytics on Apache Spark.

The library reads a map catalog made of a change log of tiles (``tile_listing``)
and a blob store of encoded tile payloads (``tile_payloads``), and computes
snapshots, exact and sampled totals of road length, data-quality reports,
version diffs and streaming views of the change log.

Every operator takes and returns a lazy :class:`pyspark.sql.DataFrame`; only the
jobs in :mod:`tessera.plans` run actions themselves.
"""

import sys

from pyspark import cloudpickle

# Python workers of a cluster need not have this package installed: closures
# handed to mapInArrow carry the package code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
