"""Shipping of Python code that runs inside Spark tasks.

Modules whose functions run on executors (pandas functions, stateful
streaming processors) register themselves here, so their code travels with
the task by value and executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Send the named module's code with each task instead of importing it on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
