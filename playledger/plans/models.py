"""The nine warehouse models, with their dependencies, materializations and data quality checks."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from playledger.operators.checks import (
    Check,
    TableReader,
    not_null,
    relationship,
    unique,
)
from playledger.plans import catalog, enriched, sales


class Storage(Enum):
    VIEW = "a named plan that stores no rows"
    TABLE = "a table that each build replaces"
    INCREMENTAL = "a table to which a build adds the rows above its high-water mark"


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse model.

    `plan` is called with the tables in `reads` once every model in `reads` and `refers_to` has passed its checks.
    For an existing incremental model, `increment` returns the rows of its plan above its high-water mark.
    """

    name: str
    plan: Callable[..., DataFrame]
    reads: tuple[str, ...]
    storage: Storage
    keys: tuple[str, ...]
    filled: tuple[str, ...] = ()
    refers_to: tuple[str, ...] = ()
    increment: Callable[[TableReader], DataFrame] | None = None
    is_mart: bool = True

    @property
    def needs(self) -> set[str]:
        return {name for name in (*self.reads, *self.refers_to) if name in MODELS}

    @property
    def checks(self) -> list[Check]:
        """Checks for uniqueness (`keys`), nulls (`keys` and `filled`) and referential integrity (`refers_to`)."""
        return [
            *(unique(self.name, key) for key in self.keys),
            *(not_null(self.name, column) for column in (*self.keys, *self.filled)),
            *(
                relationship(self.name, MODELS[parent].keys[0], parent)
                for parent in self.refers_to
            ),
        ]


_IN_BUILD_ORDER = (
    Model(
        "platform_mapping",
        lambda df: df,
        reads=("raw_platforms",),
        storage=Storage.TABLE,
        keys=("platform_code",),
        filled=("platform_name", "manufacturer"),
        is_mart=False,
    ),
    Model(
        "sales_stage",
        sales.stage_sales,
        reads=("raw_sales",),
        storage=Storage.VIEW,
        keys=("game_platform_id",),
        filled=("game_name",),
        is_mart=False,
    ),
    Model(
        "catalog_stage",
        catalog.stage_catalog,
        reads=("raw_games",),
        storage=Storage.VIEW,
        keys=("game_id",),
        filled=("game_name",),
        is_mart=False,
    ),
    Model(
        "dim_genre",
        sales.dim_genre,
        reads=("sales_stage",),
        storage=Storage.TABLE,
        keys=("genre_id", "genre_name"),
    ),
    Model(
        "dim_publisher",
        sales.dim_publisher,
        reads=("sales_stage",),
        storage=Storage.TABLE,
        keys=("publisher_id", "publisher_name"),
    ),
    Model(
        "dim_platform",
        sales.dim_platform,
        reads=("sales_stage", "platform_mapping"),
        storage=Storage.TABLE,
        keys=("platform_code",),
    ),
    Model(
        "sales_fact",
        sales.sales_fact,
        reads=("sales_stage", "dim_platform"),
        storage=Storage.TABLE,
        keys=("game_platform_id",),
        filled=("game_id", "game_name", "platform_code"),
        refers_to=("dim_genre", "dim_publisher", "dim_platform"),
    ),
    Model(
        "catalog_fact",
        catalog.catalog_fact,
        reads=("catalog_stage",),
        storage=Storage.INCREMENTAL,
        keys=("game_id",),
        filled=("game_name", "updated_at"),
        increment=lambda read: catalog.fact_increment(
            read("raw_games"), read("catalog_fact")
        ),
    ),
    Model(
        "enriched_fact",
        enriched.enriched_fact,
        reads=("sales_fact", "catalog_fact"),
        storage=Storage.TABLE,
        keys=("game_platform_id",),
        filled=("game_id", "game_name"),
        refers_to=("dim_genre", "dim_publisher"),
    ),
)

MODELS = {model.name: model for model in _IN_BUILD_ORDER}


def resolve_with_upstream(names: Iterable[str]) -> list[Model]:
    """Return the named models and all their upstream dependencies in topological order."""
    selected = {MODELS[name].name for name in names}
    for model in reversed(_IN_BUILD_ORDER):
        if model.name in selected:
            selected |= model.needs
    return [model for model in _IN_BUILD_ORDER if model.name in selected]
