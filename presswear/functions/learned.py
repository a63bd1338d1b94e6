"""Values that feature building takes from training data, kept so that other data can be prepared alike.

Medians that fill gaps, the first date and the levels of categories are small tables. Operators hand each
one to a function ``keep`` before they use it: ``as_is`` returns it, a ``Learned`` also remembers it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from presswear.session import cut_lineage

Keep = Callable[[str, DataFrame], DataFrame]


def as_is(name: str, values: DataFrame) -> DataFrame:
    return values


class Learned:
    """Small tables by name. A name that is there already gives the known table, whatever the data at hand."""

    def __init__(self, tables: dict[str, DataFrame] | None = None):
        self.tables = dict(tables or {})

    def __call__(self, name: str, values: DataFrame) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = cut_lineage(values)
        return self.tables[name]
