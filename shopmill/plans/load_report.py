"""Row count, size and throughput metrics for loads."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from shopmill.operators.statistics import count_rows_by_table
from shopmill.schema import STORED_TABLES, Shop
from shopmill.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: ``rows`` counts added rows per table; ``size_mib`` is the total shop size."""

    load: str
    rows: Mapping[str, int]
    seconds: float
    size_mib: float

    @property
    def total_rows(self) -> int:
        return sum(self.rows.values())

    @property
    def rows_per_second(self) -> float:
        return self.total_rows / self.seconds if self.seconds > 0 else 0.0

    def __str__(self) -> str:
        return (
            f"{self.load} load: {self.total_rows:,} rows in {self.seconds:.1f} s "
            f"({self.rows_per_second:,.0f} rows/s); the shop takes {self.size_mib:.2f} MiB"
        )


def report_load(
    store: Store, load_name: str, added_rows: Shop, start_time: float
) -> LoadReport:
    """Count the rows written, then log the report and save it in the store's ``marks`` metadata.

    ``start_time`` is the value of ``time.monotonic()`` when the load began.
    """
    elapsed_seconds = time.monotonic() - start_time
    size_bytes = store.current.size_in_bytes(*(table.name for table in STORED_TABLES))
    report = LoadReport(
        load_name, count_rows_by_table(added_rows), elapsed_seconds, size_bytes / 2**20
    )
    with store.transaction(f"report on the {load_name} load") as txn:
        txn.marks["last load"] = {
            **vars(report),
            "rows_per_second": report.rows_per_second,
        }
    log.info("%s", report)
    return report
