"""Fault injection helpers that crash a job just before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from skygap.storage.folders import SharedPath
from skygap.storage.table import Table
from skygap.storage.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def interrupted_before(warehouse: Warehouse, name: str) -> Iterator[None]:
    """Crash a job after it stages rows for the named table but before it publishes them."""
    with _crash_on_publish(warehouse, name, published=False):
        yield


@contextmanager
def interrupted_after(warehouse: Warehouse, name: str) -> Iterator[None]:
    """Crash a job immediately after it publishes rows to the named table."""
    with _crash_on_publish(warehouse, name, published=True):
        yield


def _crash_on_publish(warehouse: Warehouse, name: str, published: bool):
    original_publish = Table._publish

    def publish_with_crash(table: Table, staging_dir: SharedPath, label: str) -> None:
        should_crash = table.path == warehouse.table_path(name)
        if published or not should_crash:
            original_publish(table, staging_dir, label)
        if should_crash:
            raise SimulatedCrash(name)

    return patch.object(Table, "_publish", publish_with_crash)
