"""Layout metadata for a streamed flat table: its data directory and the event fields added by schema evolution."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from lendmill import storage
from lendmill.operators.events import AddedField


@dataclass(frozen=True)
class Layout:
    """A version of a table's layout.

    Data is stored in ``folder``, relative to the table root. Batches before ``next_batch`` were migrated there.
    """

    number: int = 0
    folder: str = ""
    next_batch: int = 0
    fields: tuple[AddedField, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, table_path: str) -> "Layout":
        """Load the table's current layout."""
        version, layout_json = _layout_journal(spark, table_path).latest()
        if not version:
            return cls()
        metadata = json.loads(layout_json)
        return cls(
            **metadata
            | {"fields": tuple(AddedField(*field) for field in metadata["fields"])}
        )

    def path(self, table_path: str) -> str:
        """Return the table's data directory."""
        return storage.join_path(table_path, self.folder) if self.folder else table_path

    def adopt(self, spark: SparkSession, table_path: str) -> None:
        """Commit this layout, atomically switching readers and the stream to it."""
        _layout_journal(spark, table_path).add(self.number, json.dumps(asdict(self)))


def _layout_journal(spark: SparkSession, table_path: str) -> storage.Journal:
    return storage.Journal(spark, storage.join_path(table_path, "_layouts"))
