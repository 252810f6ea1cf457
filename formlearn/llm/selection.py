"""Filter documents using a deduplication report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, xxhash64

from formlearn.llm.columns import document_key, pack_row, unpack_row
from formlearn.llm.sparse_joins import sparse_join
from formlearn.operators.joins import SizedTable


def select_kept_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row per document marked as kept in a report of `doc`, `n_rows` and `kept`.

    Only dropped or duplicated documents are looked up, so other texts are not shuffled. Among rows
    with the same id and text, a hash of the other columns breaks the tie.
    """
    duplicates = SizedTable.store(
        report.filter("NOT kept OR n_rows > 1").select("doc", "kept")
    )
    joined = sparse_join(pack_row(docs, doc=document_key()), duplicates, ["doc"])
    deduplicated = joined.filter("kept IS NULL").select("row")
    if not duplicates.rows.filter("kept").isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.union(
            joined.filter("kept").groupBy("doc").agg(canonical_row).select("row")
        )
    return unpack_row(deduplicated)
