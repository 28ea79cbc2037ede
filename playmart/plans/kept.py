"""Cache intermediate results in the target until a run completes, so retries can reuse them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.storage.files import files_digest
from playmart.storage.tables import Draft, TableStore

_PREFIX = "kept."


@dataclass(frozen=True)
class ResultCache:
    """A result cache scoped to one ``run``. Entries are invalidated when their inputs change."""

    store: TableStore
    run: int

    def has(self, name: str, inputs: Sequence[DataFrame]) -> bool:
        """Return whether this run has a cached result for these inputs."""
        fingerprint = self.store.notes.get(_PREFIX + name)
        return fingerprint is not None and fingerprint == self._origin(inputs)

    def get(
        self, name: str, inputs: Sequence[DataFrame], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the cached result for ``inputs``, computing and storing it on a cache miss."""
        table = _PREFIX + name
        fingerprint = self._origin(inputs)
        if self.store.notes.get(table) != fingerprint:
            self.store.commit(
                self.store.replace(table, compute()), **{table: fingerprint}
            )
        return self.store.read(table)

    def release(self) -> None:
        """Evict all cached results so that the store reports their directories as unused."""
        tables = [
            t
            for t, entry in self.store.notes.items()
            if t.startswith(_PREFIX) and entry
        ]
        if tables:
            empty_drafts = (
                Draft.empty(table, self.store.schema(table)) for table in tables
            )
            self.store.commit(*empty_drafts, **dict.fromkeys(tables))

    def _origin(self, inputs: Sequence[DataFrame]) -> dict:
        return {"run": self.run, "files": [files_digest(df) for df in inputs]}
