"""Build and validate models. A model is built only if its upstream models passed their checks."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playledger.concurrency import Result
from playledger.operators.checks import Check, count_failures
from playledger.plans.models import MODELS, Model, Storage, resolve_with_upstream
from playledger.reports import create_report_df
from playledger.scratch import COMPRESSION, cached, materialize
from playledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


class ChecksFailed(Exception):
    """Raised when one or more data quality checks fail."""


@dataclass(frozen=True)
class CheckReport:
    """Failure counts for each check that was run."""

    failures: Mapping[Check, int] = field(default_factory=dict)

    @property
    def failed(self) -> dict[Check, int]:
        return {check: count for check, count in self.failures.items() if count}

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailed(
                ", ".join(f"{check}: {count}" for check, count in self.failed.items())
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (check.table, check.column, check.kind, count)
            for check, count in self.failures.items()
        ]
        return create_report_df(
            spark,
            rows,
            "table_name string, column_name string, check_name string, failures bigint",
        )


@dataclass(frozen=True)
class ModelResult:
    """Build result for one model. Both fields are None if the model was skipped."""

    row_count: int | None = None
    checks: CheckReport | None = None

    @property
    def status(self) -> str:
        if self.checks is None:
            return SKIPPED
        return FAILED if self.checks.failed else PASSED


@dataclass(frozen=True)
class BuildReport:
    """Results of a build, keyed by model name."""

    models: Mapping[str, ModelResult]

    @property
    def checks(self) -> CheckReport:
        reports = [result.checks for result in self.models.values() if result.checks]
        return CheckReport(
            {
                check: count
                for report in reports
                for check, count in report.failures.items()
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        def to_row(name: str, result: ModelResult) -> tuple:
            counts = (
                (len(result.checks.failures), len(result.checks.failed))
                if result.checks
                else (None, None)
            )
            return name, result.status, result.row_count, *counts

        schema = "model_name string, status string, row_count bigint, checks_run int, checks_failed int"
        return create_report_df(
            spark, [to_row(*entry) for entry in self.models.items()], schema
        )


def build(
    warehouse: Warehouse,
    select: Iterable[str] = tuple(MODELS),
    full_refresh: bool = False,
    already_built: Mapping[str, ModelResult] | None = None,
    notes: Mapping[str, object] | None = None,
) -> BuildReport:
    """Build the selected models and their dependencies, validating each before building its dependents.

    A model that fails its checks is not rolled back. Downstream models are skipped and keep their existing
    data. `full_refresh` rebuilds the incremental fact from scratch. `notes` is metadata stored with each write.
    """
    already_built = already_built or {}

    def build_and_check(
        model: Model, upstream_results: list[ModelResult]
    ) -> ModelResult:
        if model.name in already_built:
            return already_built[model.name]
        if any(result.status != PASSED for result in upstream_results):
            return ModelResult()
        row_count = build_model(warehouse, model, full_refresh, notes)
        if model.storage is Storage.VIEW:
            # Cache the view so that its checks and downstream models do not each recompute it.
            row_count = cache_stack.enter_context(cached(warehouse.read(model.name)))
        elif row_count is None:
            row_count = warehouse.read(model.name).count()
        return ModelResult(row_count, run_checks(warehouse, [model]))

    with ExitStack() as cache_stack:
        results = _run_in_dependency_order(
            warehouse.spark, resolve_with_upstream(select), build_and_check
        )
    return BuildReport({**already_built, **results})


def build_unchecked(
    warehouse: Warehouse,
    select: Iterable[str] = tuple(MODELS),
    notes: Mapping[str, object] | None = None,
) -> None:
    """Build the selected models and their dependencies without running data quality checks."""
    models = resolve_with_upstream(select)
    consumer_counts = Counter(name for model in models for name in model.reads)

    def build_and_cache(model: Model, _: list[None]) -> None:
        build_model(warehouse, model, notes=notes)
        if model.storage is Storage.VIEW and consumer_counts[model.name] > 1:
            cache_stack.enter_context(cached(warehouse.read(model.name)))

    with ExitStack() as cache_stack:
        _run_in_dependency_order(warehouse.spark, models, build_and_cache)


def _run_in_dependency_order(
    spark: SparkSession,
    models: list[Model],
    step: Callable[[Model, list[Result]], Result],
) -> dict[str, Result]:
    """Run `step` concurrently for each model, passing its upstream results as soon as they are ready."""
    futures = {}

    def run(model: Model) -> Result:
        return step(model, [futures[name].result() for name in model.needs])

    with ThreadPoolExecutor(len(MODELS)) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                inheritable_thread_target(spark)(run), model
            )
    return {name: future.result() for name, future in futures.items()}


def build_model(
    warehouse: Warehouse,
    model: Model,
    full_refresh: bool = False,
    notes: Mapping[str, object] | None = None,
) -> int | None:
    """Build one model from the current tables, without checks. Return the row count of a full write, else None."""
    if (
        model.storage is Storage.INCREMENTAL
        and warehouse.exists(model.name)
        and not full_refresh
    ):
        warehouse.merge(
            model.name,
            materialize(model.increment(warehouse.read)),
            model.keys,
            notes=notes,
        )
        return None
    df = model.plan(*map(warehouse.read, model.reads))
    if model.storage is Storage.VIEW:
        warehouse.publish_view(model.name, df)
        return None
    # Merges size partitions by bytes, so higher compression would make each merge rewrite more rows.
    return warehouse.replace(
        model.name, df, notes, COMPRESSION if model.storage is Storage.TABLE else None
    )


def read_model_or_empty(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a model, or return an empty DataFrame with its schema if it has never been built."""
    if warehouse.exists(name) or name not in MODELS:
        return warehouse.read(name)
    model = MODELS[name]
    return model.plan(
        *(read_model_or_empty(warehouse, table).limit(0) for table in model.reads)
    )


def publish_staging_views(warehouse: Warehouse) -> None:
    """Publish each staging view whose raw table exists. Views are session-scoped."""
    for model in MODELS.values():
        if model.storage is Storage.VIEW and all(map(warehouse.exists, model.reads)):
            build_model(warehouse, model)


def register_sql_views(warehouse: Warehouse) -> None:
    """Register the staging views and the current snapshot of each table as Spark SQL temp views."""
    publish_staging_views(warehouse)
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(table)


def run_checks(warehouse: Warehouse, models: Iterable[Model]) -> CheckReport:
    """Run the checks declared by the given models and log any failures."""
    report = CheckReport(
        count_failures(
            warehouse.read, [check for model in models for check in model.checks]
        )
    )
    for check, count in report.failed.items():
        log.warning("%s has %d failures", check, count)
    return report


def check_warehouse(warehouse: Warehouse, marts_only: bool = False) -> CheckReport:
    """Validate the existing models without rebuilding them. Every check runs even if others fail."""
    publish_staging_views(warehouse)
    models = [model for model in MODELS.values() if model.is_mart or not marts_only]
    return run_checks(
        warehouse, [model for model in models if warehouse.exists(model.name)]
    )
