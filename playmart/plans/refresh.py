"""Full refresh: build models in dependency order and resume interrupted runs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import DEFAULT_THREADS, map_concurrently
from playmart.plans.kept import ResultCache
from playmart.plans.project import VIEWS, Mart, MartInputs, Model, View, select_models
from playmart.plans.warehouse import Warehouse
from playmart.storage.tables import Draft

BUILT = "built"
MISSING_INPUT = "missing_input"


def run(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    select: Iterable[str] | None = None,
    threads: int = DEFAULT_THREADS,
) -> dict[str, str]:
    """Rebuild the selected models or layers (all by default) without running data quality checks.

    Recency is measured at ``as_of``, which defaults to now. Unselected upstream models are not
    built. Returns each selected model's status: ``built``, or ``missing_input`` if an upstream view
    does not exist.
    """
    models = select_models(select)
    return Attempt.begin(warehouse, models, as_of, threads).build(models)


def resume(warehouse: Warehouse, threads: int = DEFAULT_THREADS) -> dict[str, str]:
    """Build the pending models from the target's last run, using that run's ``as_of``.

    Returns the status of those models. This is a no-op if the last run completed.
    """
    last_run = warehouse.store.notes.get("run")
    if last_run is None:
        raise LookupError(f"no run to resume in {warehouse.store.folder.location}")
    pending = _get_pending_models(warehouse)
    if not pending:
        return {}
    run_state = last_run | {"attempt": last_run["attempt"] + 1}
    return Attempt.recorded(warehouse, run_state, threads).build(pending)


def dry_run(
    spark: SparkSession, source: str, select: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Return the selected models as DataFrames to verify they resolve. Nothing is published."""
    staged = {view.name: view.staging.read(spark, source) for view in VIEWS}
    inputs = MartInputs(staged.__getitem__, datetime.now())
    return {
        model.name: (
            model.compute(inputs) if isinstance(model, Mart) else staged[model.name]
        )
        for model in select_models(select)
    }


@dataclass(frozen=True)
class Attempt:
    """A single attempt at a run.

    Models are published as they finish, so an interruption affects only the unfinished ones.
    Intermediate event results stay cached in the target until the run completes.
    """

    warehouse: Warehouse
    run: int
    number: int
    as_of: datetime
    threads: int

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        models: Sequence[Model],
        as_of: datetime | None = None,
        threads: int = DEFAULT_THREADS,
    ) -> "Attempt":
        """Start a new run for ``models`` and return its first attempt."""
        run_state = {
            "number": warehouse.store.notes.get("run", {}).get("number", 0) + 1,
            "attempt": 1,
            "as_of": (as_of or datetime.now()).isoformat(),
            "models": [model.name for model in models],
        }
        return cls.recorded(warehouse, run_state, threads)

    @classmethod
    def recorded(cls, warehouse: Warehouse, run_state: dict, threads: int) -> "Attempt":
        """Create an attempt, first persisting the run state so that the run can be resumed."""
        warehouse.store.commit(run=run_state)
        as_of = datetime.fromisoformat(run_state["as_of"])
        return cls(warehouse, run_state["number"], run_state["attempt"], as_of, threads)

    def build(self, models: Sequence[Model]) -> dict[str, str]:
        """Publish the views, then build the marts concurrently. Return each model's status."""
        for model in models:
            if isinstance(model, View):
                self._publish(model)
        ready = [
            model for model in models if all(map(self.warehouse.has, model.inputs))
        ]
        marts = [model for model in ready if isinstance(model, Mart)]
        inputs = self._inputs(marts)

        def build_mart(mart: Mart) -> None:
            self._publish(mart, self.write(mart, inputs))

        map_concurrently(self.warehouse.spark, build_mart, marts, self.threads)
        if not _get_pending_models(self.warehouse):
            self._kept.release()
        return {
            model.name: BUILT if model in ready else MISSING_INPUT for model in models
        }

    def write(self, mart: Mart, inputs: MartInputs | None = None) -> Draft:
        """Compute a mart and write it to the target as a draft, not yet visible to readers."""
        df = mart.compute(inputs or self._inputs([mart]))
        with mart.writing(self.warehouse.spark):
            store = self.warehouse.store
            return store.replace(mart.name, df, mart.partition, arranged=mart.arranged)

    @property
    def _kept(self) -> ResultCache:
        return ResultCache(self.warehouse.store, self.run)

    def _inputs(self, marts: Sequence[Mart]) -> MartInputs:
        """Create the inputs for ``marts``, sharing session event counts across the run."""
        pending = [
            model
            for model in _get_pending_models(self.warehouse)
            if isinstance(model, Mart)
        ]
        inputs = MartInputs(
            self.warehouse.read, self.as_of, kept=self._kept if pending else None
        )
        if not any(mart.uses_tallies for mart in marts):
            return inputs
        consumers = {mart.name for mart in (*marts, *pending) if mart.uses_tallies}
        return replace(
            inputs, store_tallies=len(consumers) > 1 or inputs.has_kept_tallies
        )

    def _publish(self, model: Model, *drafts: Draft) -> None:
        self.warehouse.publish(model, *drafts, run=self.run, attempt=self.number)


def _get_pending_models(warehouse: Warehouse) -> list[Model]:
    """Return the models that the target's last run selected but has not yet published."""
    last_run = warehouse.store.notes["run"]
    published = {
        name
        for name, build in warehouse.built.items()
        if build.get("run") == last_run["number"]
    }
    return select_models(set(last_run["models"]) - published)
