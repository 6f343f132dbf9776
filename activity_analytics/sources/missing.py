"""Tell a table that does not exist yet from one that cannot be read."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def raise_unless_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that the path read does not exist."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
