"""Job results and reporting."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from clickrank.core import storage

_log = logging.getLogger("clickrank")


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its reported metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finalize_job(rows: DataFrame, output: str, /, **report: Any) -> JobResult:
    """Log the report, write it to `report.json` in the output directory and return the job result."""
    _log.info("%s: %s", output, report)
    storage.write_json(rows.sparkSession, f"{output}/report.json", report)
    return JobResult(rows, report)
