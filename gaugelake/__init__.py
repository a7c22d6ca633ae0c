"""Load wide-format data-logger exports into a Parquet store of readings and analyse them with Spark."""

import sys

from pyspark import cloudpickle

from gaugelake.plans.intake import LoadRefused, LoadReport
from gaugelake.plans.load import load_folder, read_batch
from gaugelake.session import build_session
from gaugelake.settings import LoadSettings
from gaugelake.sources.store import ReadingStore

__all__ = [
    "LoadRefused",
    "LoadReport",
    "LoadSettings",
    "ReadingStore",
    "build_session",
    "load_folder",
    "read_batch",
]

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
