"""Making the package's Python callbacks runnable on executors.

Python data sources and stateful pandas functions run in executor Python
workers.  When the package is not installed there, its modules are shipped
with the callback itself: cloudpickle serialises them by value instead of by
module name.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_shipped = False


def ship_package() -> None:
    """Serialise this package's code by value in every closure sent to workers."""
    global _shipped
    if _shipped:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    _shipped = True
