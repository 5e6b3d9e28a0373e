"""Filter documents by per-row selection results without shuffling their text."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobglean.operators.partitioning import filter_by_ids
from jobglean.sources.folders import new_temp_path, stored


def filter_chosen_rows(
    docs: DataFrame, decisions: DataFrame, fallback: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the selected rows of ``docs`` unchanged. ``decisions`` has one ``(doc_id, chosen)`` row per input row.

    Rows with a unique ID are filtered map-side using a bitmap of the selected IDs; a shuffle is needed only if the
    bitmap is too large to broadcast. Null or duplicate IDs are ambiguous, so those rows are passed to ``fallback`` as
    ``(doc, doc_id, text)``, and it returns the ones to keep. Other columns pass through regardless of their names, and
    empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("long")
    has_unique_id = doc_id.isNotNull() & (F.col("n_rows") == 1)
    id_stats = decisions.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.bool_or("chosen").alias("chosen")
    )
    ids = stored(
        id_stats.filter(F.col("chosen")), new_temp_path(docs.sparkSession, "chosen")
    )

    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    selected = filter_by_ids(rows, doc_id, ids.filter(has_unique_id)).select("doc")
    if not ids.filter(~has_unique_id).isEmpty():
        ambiguous = filter_by_ids(rows, doc_id, ids.filter(~has_unique_id)).unionByName(
            rows.filter(doc_id.isNull())
        )
        selected = selected.unionByName(fallback(ambiguous).select("doc"))
    return selected.select("doc.*")
