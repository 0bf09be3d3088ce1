"""Log job output summaries and fail jobs whose tables contain duplicate rows."""

import json
import logging

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


class DuplicateRowsError(RuntimeError):
    """Raised when a table that requires unique keys contains duplicates."""


def log_and_validate_summary(
    job_name: str, summary: DataFrame, known_duplicates: int = 0
) -> dict:
    """Collect a one-row summary, log it and return it as a dict.

    Raises ``DuplicateRowsError`` if ``duplicate_groups`` exceeds the known number of pre-existing duplicates.
    """
    metrics = summary.first().asDict()
    _log.info("%s: %s", job_name, json.dumps(metrics, default=str))
    if metrics.get("duplicate_groups", 0) > known_duplicates:
        raise DuplicateRowsError(
            f"{job_name} left {metrics['duplicate_groups']} keys stored more than once"
        )
    return metrics
