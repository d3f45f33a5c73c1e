"""Ingest job: parse landed JSON Lines into a typed table and quarantine malformed lines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.parallel import run_concurrently
from starsift.schemas import LANDED_LINES
from starsift.scratch import temporarily
from starsift.sinks.store import Store
from starsift.sources import landing

log = logging.getLogger(__name__)

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantined_lines"


def ingest_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``records`` and ``quarantined_lines`` tables and return the records.

    The ``ingest`` commit metadata entry counts records, rejected lines and records with a missing
    or unparseable timestamp.
    """
    require_columns(lines, LANDED_LINES.names, "Ingesting")
    parsed = landing.clear_raw_line_unless_rejected(landing.parse_lines(lines))
    with store.transaction() as txn, temporarily(parsed) as materialized:
        records, _, counts = run_concurrently(
            store.spark,
            lambda: txn.replace(
                RECORDS_TABLE, landing.select_typed_records(materialized)
            ),
            lambda: txn.replace(QUARANTINE_TABLE, landing.rejected_lines(materialized)),
            lambda: _count_outcomes(materialized),
        )
        txn.marks["ingest"] = counts
    log.info("Ingested into %s: %s", store.path, counts)
    return records


def _count_outcomes(parsed: DataFrame) -> dict[str, int]:
    kind = F.col("kind")
    counts = parsed.agg(
        F.count_if(kind == landing.RECORD).alias("records"),
        F.count_if(landing.is_rejected()).alias("rejected_lines"),
        F.count_if((kind == landing.RECORD) & F.isnull("reviewed_at")).alias(
            "unreadable_times"
        ),
    )
    return counts.first().asDict()
