"""Date columns from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_unpadded_date(text: Column) -> Column:
    """Dates written without zero padding, such as ``2024-1-5``; padded text parses too.

    Text that is not a date gives null rather than failing the job.
    """
    return F.try_to_date(text, "y-M-d")
