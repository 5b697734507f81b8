"""Fault injection for simulating a job crash between write and commit."""

from playledger.sources.warehouse import TableVersion, Warehouse


class Stopped(Exception):
    """Raised to simulate a job crash."""


class FailBeforeCommitWarehouse(Warehouse):
    """Warehouse that writes the given table's files but fails just before committing them."""

    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.location)
        self._table = table

    def publish(self, table: str, version: TableVersion) -> None:
        if table == self._table:
            raise Stopped
        super().publish(table, version)
