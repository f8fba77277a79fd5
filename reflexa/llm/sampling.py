"""Draw rows of a table of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_draw(documents: DataFrame, seed: int) -> Column:
    """A number from 0 up to 1 for each row, by a hash of ``doc_id`` and ``text``.

    Copies of a text get numbers of their own, so a share of the numbers is about that share
    of the rows, however often a text occurs. Without ``doc_id`` the row's place takes part.
    """
    own = F.col("doc_id") if "doc_id" in documents.columns else F.monotonically_increasing_id()
    return F.pmod(F.xxhash64(own, "text", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
