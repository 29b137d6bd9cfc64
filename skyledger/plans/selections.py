"""Dashboard filter selections and a helper to union their panels into one DataFrame."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import run_concurrently


@dataclass(frozen=True)
class Selection:
    """Dashboard filters on city and on time from ``start`` (inclusive) to ``end`` (exclusive).

    ``cities`` is a collection of names or a DataFrame with a ``city`` column. ``None`` disables any filter.
    """

    cities: Collection[str] | DataFrame | None = None
    start: datetime | None = None
    end: datetime | None = None

    def city_table(self, spark: SparkSession) -> DataFrame | None:
        if self.cities is None:
            return None
        if isinstance(self.cities, DataFrame):
            return self.cities.select("city")
        return spark.createDataFrame(
            pa.table({"city": pa.array(list(self.cities), pa.string())})
        )


def union_panels(
    spark: SparkSession,
    get_panel_builders: Callable[[Selection], Mapping[str, Callable[[], DataFrame]]],
    selections: Mapping[str, Selection],
    columns: Sequence[str],
) -> DataFrame:
    """Union all panels of all named selections, filling any ``columns`` a panel lacks with nulls."""

    def build_labeled_panels(name: str) -> list[DataFrame]:
        builders = get_panel_builders(selections[name]).items()
        return [
            build().withColumns({"selection": F.lit(name), "panel": F.lit(panel)})
            for panel, build in builders
        ]

    panel_groups = run_concurrently(
        spark, *(partial(build_labeled_panels, name) for name in selections)
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        chain.from_iterable(panel_groups),
    )
    return unioned.select("selection", "panel", *columns)
