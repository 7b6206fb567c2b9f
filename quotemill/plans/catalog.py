"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import (
    collection,
    increments,
    macro,
    membership,
    models,
    operations,
    prices,
    quality,
    star,
    streams,
)

_MODULES = (
    collection,
    star,
    quality,
    operations,
    increments,
    membership,
    prices,
    macro,
    models,
    streams,
)


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
