"""Ship executor-side Python with the task instead of requiring an install.

Functions of a module registered here are pickled by value, so Python
workers do not need the package on their path.  Modules whose functions run
inside pandas UDFs or ``applyInPandas`` call ``ship_by_value(__name__)``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
