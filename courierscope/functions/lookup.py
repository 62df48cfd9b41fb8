"""Literal lookups and defaults."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_category(c: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Look ``c`` up in a literal dictionary, with ``default`` for unknown or NULL keys."""
    c = F.col(c) if isinstance(c, str) else c
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.when(c.isNotNull(), F.try_element_at(literal, c))
    return F.coalesce(found, F.lit(default))


def fill_default(c: Column | str, default) -> Column:
    """``c``, or ``default`` where it is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(default))
