"""streamkeel: keyed sensor-reading and word-count jobs on Spark SQL and Structured Streaming.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers (``sources``), writers (``sinks``),
stateful streaming operators (``streaming``) and complete jobs over the project
tables (``plans``).  Every operator is expressed with the DataFrame API so that
Catalyst can prune, push down and plan it; Python runs only inside Arrow-batched
pandas functions where per-key streaming state or a caller's own function needs it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run inside tasks (pandas functions,
# state functions) travel with their code, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
