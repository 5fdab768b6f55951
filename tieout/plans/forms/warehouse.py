"""Output tables of the form load: facts, batch register and run log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tieout.plans.facts.storage import estimate_bucket_count, fact_table
from tieout.plans.forms.batches import get_max_batch_id, register_table
from tieout.plans.forms.run_log import log_table
from tieout.session import run_in_parallel
from tieout.sources.locations import Location
from tieout.sources.stored_table import StoredTable

_SETTINGS_FILE = "warehouse.json"


@dataclass(frozen=True)
class Warehouse:
    """A folder holding the load's tables and all of its state, so any process can ``open`` it.

    ``highest_inherited_id`` is the maximum batch id in the imported facts, which may contain
    unregistered ids. It is recorded at import time so that loads avoid a full fact table scan.
    """

    folder: Location
    entity_buckets: int
    highest_inherited_id: int

    @classmethod
    def create(
        cls,
        folder: Location,
        facts: DataFrame,
        register: DataFrame,
        entity_buckets: int | None = None,
    ) -> Warehouse:
        """Create a warehouse in an empty folder from existing facts and batch register entries."""
        if folder.entries():
            raise FileExistsError(f"{folder.path} is not empty")
        warehouse = cls(
            folder,
            entity_buckets or estimate_bucket_count(facts),
            highest_inherited_id=0,
        )
        max_batch_id, _, _ = run_in_parallel(
            lambda: get_max_batch_id(facts, "sk_lote", "sk_lote_upd"),
            lambda: warehouse.facts.create(facts),
            lambda: warehouse.register.create(register),
        )
        settings = {
            "entity_buckets": warehouse.entity_buckets,
            "highest_inherited_id": max_batch_id,
        }
        (folder / _SETTINGS_FILE).write_json(settings)
        return cls.open(folder)

    @classmethod
    def open(cls, folder: Location) -> Warehouse:
        """Open an existing warehouse. Raise ``FileNotFoundError`` unless it was fully created."""
        settings = (folder / _SETTINGS_FILE).read_json()
        if settings is None:
            raise FileNotFoundError(f"there is no warehouse in {folder.path}")
        return cls(folder, **settings)

    def tables(self) -> dict[str, DataFrame]:
        """Return the current facts and batch register, keyed by the table names that jobs use."""
        return {
            table.folder.name: table.read() for table in (self.facts, self.register)
        }

    @cached_property
    def facts(self) -> StoredTable:
        return fact_table(self.folder / "form_facts", self.entity_buckets)

    @cached_property
    def register(self) -> StoredTable:
        return register_table(self.folder / "batch_register")

    @cached_property
    def log(self) -> StoredTable:
        return log_table(self.folder / "load_log")
