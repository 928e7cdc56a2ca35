"""Every job and report as a function of a session and one folder of tables.

The folder holds the inputs and the state tables, and is only read. A job that changes state runs
in full against a trial store in the checkpoint folder, and returns what it did there.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "runs",
    "postings",
    "matching",
    "registry",
    "enrichment",
    "contacts",
    "export",
    "reports",
    "streams",
    "learning",
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name: the public functions of the modules in ``TOPICS``."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
