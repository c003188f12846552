"""Shipping worker-side Python code with the tasks that use it.

Functions run by ``mapInPandas`` or ``applyInPandas`` are pickled on the driver.
Registering their modules for pickling by value sends the code itself, so the
executors need no installed copy of this package; on a cluster where the package
is installed on every executor this is harmless.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(module)
