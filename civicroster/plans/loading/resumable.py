"""Resumable load of all five tables that writes each delivery exactly once."""

import logging

from civicroster.plans.loading.guarded import Delivery
from civicroster.sources.warehouse import Warehouse
from civicroster.tables import TABLES

log = logging.getLogger(__name__)


class PartialLoadError(Exception):
    """Raised when a table write fails. ``rows_added`` holds the counts for the preceding tables."""

    def __init__(self, name: str, table_name: str, rows_added: dict[str, int]):
        super().__init__(
            f"delivery {name!r} stopped at {table_name}; submit it again to resume"
        )
        self.table_name = table_name
        self.rows_added = rows_added


def append_delivery_idempotently(
    name: str, delivery: Delivery, warehouse: Warehouse
) -> dict[str, int]:
    """Appends a delivery to the tables that do not have it yet; returns rows added per table.

    Each table is written as a batch identified by ``name``. The rename that makes the rows visible
    to readers also marks the batch as committed, so data and commit state cannot diverge and a
    restart needs no state outside the warehouse.
    """
    rows_added = {}
    for table in TABLES:
        target_table = warehouse.table_of(table)
        try:
            written = target_table.append(delivery[table], batch=name)
        except Exception as error:
            raise PartialLoadError(name, table.name, rows_added) from error
        rows_added[table.name] = target_table.read([name]).count() if written else 0
        log.info(
            "%s: delivery %s added %d rows", table.name, name, rows_added[table.name]
        )
    return rows_added
