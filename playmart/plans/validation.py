"""Run data quality checks on a warehouse, either after a build or layer by layer during one."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame

from playmart.concurrency import DEFAULT_THREADS, map_concurrently
from playmart.plans.project import MARTS, MODELS, VIEWS, View
from playmart.plans.refresh import Attempt
from playmart.plans.warehouse import Warehouse
from playmart.quality.checks import (
    Check,
    Relationship,
    Severity,
    PrefilteredCheck,
    Unique,
    count_failures,
)
from playmart.quality.suites import CHECKS
from playmart.sources.schemas import RAW_TABLES
from playmart.storage.files import files_digest

SOURCES = tuple(table.name for table in RAW_TABLES)


@dataclass(frozen=True)
class CheckResult:
    """The failure count of a single check."""

    relation: str
    check_name: str
    column_name: str
    failures: int
    severity: Severity | None = None


@dataclass(frozen=True)
class ValidationReport:
    """Check results per relation, plus the models that were skipped.

    ``row_counts`` holds any row counts computed during validation. ``sources`` is set by
    :func:`build` so that a later build can reuse the source results.
    """

    results: dict[str, list[CheckResult]]
    skipped: Sequence[str]
    severity: Severity = Severity.ERROR
    row_counts: Mapping[str, int] = field(default_factory=dict)
    sources: "CheckedSources | None" = field(default=None, compare=False, repr=False)

    def failed(self, relation: str) -> list[CheckResult]:
        """Return the relation's check results that have at least one failure."""
        return [result for result in self.results.get(relation, ()) if result.failures]

    def clears(self, relation: str) -> bool:
        """Return whether the relation was checked and has no error-level failures."""
        severities = {
            result.severity or self.severity for result in self.failed(relation)
        }
        return relation in self.results and Severity.ERROR not in severities

    def status(self, relation: str) -> str:
        """Return the relation's status: ``passed``, ``failed`` or ``skipped``."""
        if relation not in self.results:
            return "skipped"
        return "failed" if self.failed(relation) else "passed"

    @property
    def passed(self) -> bool:
        """Whether no model was skipped and every check passed."""
        return not self.skipped and not any(map(self.failed, self.results))

    @property
    def succeeded(self) -> bool:
        """Whether no model was skipped and any failures are only warnings."""
        return not self.skipped and all(map(self.clears, self.results))


@dataclass(frozen=True)
class CheckedSources:
    """Cached validation of the raw tables: file digests, the report and the stored failures."""

    files: Sequence[str]
    report: ValidationReport
    stored: Mapping[str, DataFrame]


def validate(
    warehouse: Warehouse, threads: int = DEFAULT_THREADS, store_all: bool = False
) -> ValidationReport:
    """Run every declared check on the sources and the published models, without rebuilding.

    A failing check does not stop the others. Models missing from the target are reported as
    skipped. Overlapping sessions are written to the target; with ``store_all``, so are the
    failures of every other check.
    """
    available = [name for name in (*SOURCES, *MODELS) if warehouse.has(name)]
    skipped = [name for name in MODELS if name not in available]
    return _check_relations(
        warehouse, available, ValidationReport({}, skipped), threads, store_all
    )


def build(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    severity: Severity = Severity.ERROR,
    threads: int = DEFAULT_THREADS,
    sources: CheckedSources | None = None,
) -> ValidationReport:
    """Refresh all models, validating the sources and each layer before building downstream.

    A model is skipped, and left unchanged in the target, if any of its inputs was skipped or fails
    a check with ``Severity.ERROR``. ``severity`` is the default for checks that do not set one.

    Pass ``sources`` from a previous build's report to revalidate the raw tables only if their
    files have changed.
    """
    # Record no models as pending; otherwise a resume would build the skipped ones unvalidated.
    attempt = Attempt.begin(warehouse, [], as_of, threads)
    sources = _check_sources(warehouse, sources, threads)
    report = replace(sources.report, severity=severity, sources=sources)
    for layer in (VIEWS, MARTS):
        models = [model for model in layer if all(map(report.clears, model.inputs))]
        report = _check_relations(
            warehouse, list(attempt.build(models)), report, threads
        )
    return replace(
        report, skipped=[name for name in MODELS if name not in report.results]
    )


def _check_sources(
    warehouse: Warehouse, cached: CheckedSources | None, threads: int
) -> CheckedSources:
    """Validate the raw tables and store their failures, reusing ``cached`` if no file changed."""
    digests = [files_digest(warehouse.read(name)) for name in SOURCES]
    if cached is not None and cached.files == digests:
        for table, failures_df in cached.stored.items():
            warehouse.store.save(table, failures_df)
        return cached
    report = _check_relations(warehouse, SOURCES, ValidationReport({}, ()), threads)
    tables = [
        check.stored_as for name in SOURCES for check in CHECKS[name] if check.stored_as
    ]
    return CheckedSources(
        digests, report, {table: warehouse.store.read(table) for table in tables}
    )


def _check_relations(
    warehouse: Warehouse,
    relations: Sequence[str],
    so_far: ValidationReport,
    threads: int,
    store_all: bool = False,
) -> ValidationReport:
    """Validate ``relations`` concurrently and return ``so_far`` extended with their results.

    Checks that reference an unvalidated relation are omitted. If ``so_far`` has results for a raw
    table, its view must have been built from that same table.
    """
    available = {*so_far.results, *relations}

    def check_relation(relation: str) -> tuple[list[CheckResult], int | None]:
        checks = [
            check for check in CHECKS[relation] if set(check.parents) <= available
        ]
        row_count = so_far.row_counts.get(_find_passthrough_source(relation))
        if row_count is None and any(
            isinstance(check, PrefilteredCheck) for check in checks
        ):
            row_count = warehouse.read(relation).count()
        results = []
        for severity in dict.fromkeys(check.severity for check in checks):
            pending = []
            for check in (check for check in checks if check.severity is severity):
                if source_result := _find_reusable_source_result(
                    relation, check, so_far
                ):
                    results.append(
                        replace(source_result, relation=relation, severity=severity)
                    )
                elif isinstance(check, PrefilteredCheck):
                    pending.append(replace(check, row_count=row_count))
                else:
                    pending.append(check)
            if pending:
                counts_df = count_failures(
                    warehouse.read, relation, pending, warehouse.store, store_all
                )
                results += [CheckResult(*row, severity) for row in counts_df.collect()]
        return results, row_count

    results = dict(so_far.results)
    row_counts = dict(so_far.row_counts)
    outputs = map_concurrently(warehouse.spark, check_relation, relations, threads)
    for relation, (relation_results, row_count) in zip(relations, outputs, strict=True):
        results[relation] = relation_results
        if row_count is not None:
            row_counts[relation] = row_count
    return replace(so_far, results=results, row_counts=row_counts)


def _find_reusable_source_result(
    relation: str, check: Check, so_far: ValidationReport
) -> CheckResult | None:
    """Return the raw table's result for the same key check, if the view leaves keys unchanged."""
    raw_name = _find_passthrough_source(relation, check.column)
    if raw_name not in so_far.results or not isinstance(check, Unique | Relationship):
        return None
    if isinstance(check, Relationship):
        check = replace(
            check,
            parent=_find_passthrough_source(check.parent, check.field or check.column),
        )
    check_key = (check.name, check.column)
    source_checks = [
        other for other in CHECKS[raw_name] if (other.name, other.column) == check_key
    ]
    if [replace(other, severity=check.severity) for other in source_checks] != [check]:
        return None
    return next(
        r
        for r in so_far.results[raw_name]
        if (r.check_name, r.column_name) == check_key
    )


def _find_passthrough_source(relation: str, *columns: str) -> str | None:
    """Return the raw table a view maps row for row, if ``columns`` pass through unchanged."""
    model = MODELS.get(relation)
    if isinstance(model, View) and set(columns) <= set(model.staging.columns):
        return model.staging.raw.name
    return None
