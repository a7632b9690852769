"""PySpark analytics for wholesale electricity markets and grid batteries.

Jobs are defined in ``plans``, ``streaming`` and ``models``. This module exports the types and
helpers used to build their arguments.
"""

import sys

from pyspark import cloudpickle

from gridmarket.functions.labels import ServiceGrouping
from gridmarket.periods import DateRange, Period
from gridmarket.session import build_session
from gridmarket.sources.datasets import Selection
from gridmarket.sources.publication import Publication
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    FrameWarehouse,
    JdbcWarehouse,
)

__all__ = [
    "CatalogWarehouse",
    "CuratedStore",
    "DateRange",
    "FolderWarehouse",
    "FrameWarehouse",
    "JdbcWarehouse",
    "Period",
    "Publication",
    "Selection",
    "ServiceGrouping",
    "build_session",
]

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
