"""Predefined queries that run the warehouse end to end on a scratch target and report results."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playmart.operators.joins import union_all
from playmart.operators.rows import create_literal_df
from playmart.period import AS_OF
from playmart.plans import refresh, validation
from playmart.plans.project import MODELS, select_models
from playmart.plans.scratch import (
    create_empty_warehouse,
    get_scratch_catalog_options,
    build_scratch_warehouse,
)
from playmart.plans.warehouse import Warehouse


def warehouse_run(spark: SparkSession, source: str) -> DataFrame:
    """Run a full refresh and report each model's schema, materialization and row count.

    Use this as the nightly job when data quality issues must not block reporting.
    """
    warehouse = build_scratch_warehouse(spark, source)
    counts = _row_counts(warehouse, MODELS)
    rows = [
        (model.name, warehouse.schema_of(model), model.materialized, counts[model.name])
        for model in MODELS.values()
    ]
    schema = "model string, schema_name string, materialized string, row_count bigint"
    return create_literal_df(spark, rows, schema)


def warehouse_build(spark: SparkSession, source: str) -> DataFrame:
    """Build with checks at each severity and report which relations passed, failed or were skipped.

    This shows what a strict build blocks and what a lenient build allows.
    """
    rows, sources = [], None
    for severity in validation.Severity:
        warehouse = create_empty_warehouse(spark, source)
        report = validation.build(warehouse, AS_OF, severity, sources=sources)
        sources = report.sources
        counts = _row_counts(warehouse, report.results, report.row_counts)
        for name in (*report.results, *report.skipped):
            num_failed = len(report.failed(name)) if name in counts else None
            rows.append(
                (
                    severity.value,
                    name,
                    report.status(name),
                    counts.get(name),
                    num_failed,
                )
            )
    schema = "severity string, relation string, status string, row_count bigint, failed_checks bigint"
    return create_literal_df(spark, rows, schema)


def warehouse_test(spark: SparkSession, source: str) -> DataFrame:
    """Run all data quality checks on a built warehouse and summarize the results per relation.

    The summary shows which tables pass validation. The checks do not rebuild any tables.
    """
    report = validation.validate(build_scratch_warehouse(spark, source))
    rows = []
    for relation, results in report.results.items():
        failures = sum(result.failures for result in results)
        rows.append(
            (
                relation,
                len(results),
                len(report.failed(relation)),
                failures,
                not failures,
            )
        )
    schema = "relation string, checks bigint, failed_checks bigint, failures bigint, passed boolean"
    return create_literal_df(spark, rows, schema)


def warehouse_check_results(spark: SparkSession, source: str) -> DataFrame:
    """Run all data quality checks on a built warehouse and report the failure count per check.

    Use this to investigate a relation that failed validation.
    """
    report = validation.validate(build_scratch_warehouse(spark, source))
    rows = [
        (result.relation, result.check_name, result.column_name, result.failures)
        for results in report.results.values()
        for result in results
    ]
    schema = "relation string, check_name string, column_name string, failures bigint"
    return create_literal_df(spark, rows, schema)


def warehouse_run_selected(spark: SparkSession, source: str) -> DataFrame:
    """Refresh marts, staging, then marts again on one target and report each model's status.

    Marts depend on the staging views but never create them. Selecting a layer avoids a full
    refresh when only that layer's definitions have changed.
    """
    warehouse = create_empty_warehouse(spark, source)
    rows = []
    for run_no, layer in enumerate(("marts", "staging", "marts"), start=1):
        statuses = refresh.run(warehouse, AS_OF, [layer])
        counts = _row_counts(warehouse, filter(warehouse.has, statuses))
        rows += [
            (run_no, model, status, counts.get(model))
            for model, status in statuses.items()
        ]
    return create_literal_df(
        spark, rows, "run_no int, model string, status string, row_count bigint"
    )


def warehouse_resume(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a failure between writing and publishing the event fact table, then resume the run.

    This demonstrates that recovery rebuilds only the unfinished models.
    """
    interrupted_warehouse = create_empty_warehouse(spark, source)
    attempt = refresh.Attempt.begin(interrupted_warehouse, select_models(), AS_OF)
    attempt.build(select_models(["staging", "dim_players", "fct_sessions"]))
    attempt.write(MODELS["fct_game_events"])

    warehouse = Warehouse(
        spark,
        source,
        interrupted_warehouse.store.folder.location,
        **get_scratch_catalog_options(spark)
    )
    refresh.resume(warehouse)
    counts = _row_counts(warehouse, MODELS)
    rows = [
        (model, warehouse.built[model]["attempt"], counts[model]) for model in MODELS
    ]
    return create_literal_df(spark, rows, "model string, attempt int, row_count bigint")


def _row_counts(
    warehouse: Warehouse,
    relations: Iterable[str],
    known_counts: Mapping[str, int] | None = None,
) -> dict[str, int]:
    known_counts = dict(known_counts or {})
    count_dfs = [
        warehouse.read(name).agg(
            lit(name).alias("relation"), count("*").alias("row_count")
        )
        for name in relations
        if name not in known_counts
    ]
    return (
        known_counts | dict(union_all(count_dfs).collect())
        if count_dfs
        else known_counts
    )
