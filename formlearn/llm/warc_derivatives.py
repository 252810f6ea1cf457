"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from formlearn.llm.columns import pack_row, unpack_row
from formlearn.llm.tasks import map_bytes
from formlearn.llm.warc_records import compose_record, record_id
from formlearn.llm.warc_responses import RESPONSE_SCHEMA, parse_response

_PLAIN_TEXT = "text/plain; charset=utf-8"


def derive_records(
    records: DataFrame, max_inflated_bytes: int = 64 * 2**20
) -> DataFrame:
    """Replace each response in `record` with a metadata record and a conversion record.

    Both reference the response in `WARC-Refers-To`, and the metadata record references the
    conversion in `WARC-Concurrent-To`. The metadata is JSON containing all WARC and HTTP headers in
    order, the response's digests, and the page title, meta tags and links. The conversion contains
    all visible text in UTF-8 and is omitted for non-text payloads. No shuffle is required.

    Adds `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_block_digest`,
    `source_payload_digest` (as declared, or computed if missing) and `problem`, overwriting columns
    with those names. Other input columns are copied to both rows.

    Responses that are truncated or fail digest validation are still converted, with the error in
    `problem`. Those that cannot be decompressed within `max_inflated_bytes` produce metadata only.
    A null or malformed record produces one row with only `problem` populated, and other record
    types are dropped. Duplicate responses produce duplicate rows with the same ids, and empty input
    gives empty output.
    """

    def parse_batch(batch: list[bytes]) -> list[dict | None]:
        return [parse_response(record, max_inflated_bytes) for record in batch]

    parsed_df = pack_row(
        records, source=map_bytes("record", lambda: parse_batch, RESPONSE_SCHEMA)
    )
    parsed_df = parsed_df.withColumn("row", col("row").withField("record", lit("")))
    source = col("source")
    record_type = col("warc_type")
    record_types = (
        when(isnull(source.warc_headers), array(lit(None)))
        .when(isnull(source.text), lit(["metadata"]))
        .otherwise(lit(["metadata", "conversion"]))
    )

    def derive_id(warc_type: Column) -> Column:
        return record_id(
            warc_type, source.record_id, source.target_uri, source.block_digest
        )

    is_metadata = record_type == "metadata"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": derive_id(record_type),
        "WARC-Refers-To": source.record_id,
        "WARC-Concurrent-To": when(
            is_metadata & isnotnull(source.text), derive_id(lit("conversion"))
        ),
        "WARC-Target-URI": source.target_uri,
        "WARC-Date": source.date,
        "Content-Type": when(is_metadata, "application/json").otherwise(_PLAIN_TEXT),
    }
    derived_df = parsed_df.filter(isnotnull(source)).withColumn(
        "warc_type", explode(record_types)
    )
    return unpack_row(
        derived_df.withColumn(
            "block", when(is_metadata, _metadata_json(source)).otherwise(source.text)
        ),
        warc_type=record_type,
        record_id=when(isnotnull(record_type), derive_id(record_type)),
        refers_to=source.record_id,
        target_uri=source.target_uri,
        source_block_digest=source.block_digest,
        source_payload_digest=source.payload_digest,
        problem=source.problem,
        record=when(isnotnull(record_type), compose_record(headers, col("block"))),
    )


def _metadata_json(source: Column) -> Column:
    """Build the JSON body of a metadata record, following the WAT envelope structure."""
    page = {
        "Head": {"Title": source.title, "Metas": source.metas},
        "Links": source.links,
    }
    response = {
        "Response-Message": {"Status": source.status},
        "Headers": source.http_headers,
        "Entity-Length": source.payload_bytes,
        "Entity-Digest": source.payload_digest,
        "Charset": source.charset,
        "HTML-Metadata": page,
    }
    payload = {"Block-Digest": source.block_digest, "HTTP-Response-Metadata": response}
    envelope = {
        "WARC-Header-Metadata": source.warc_headers,
        "Payload-Metadata": payload,
    }
    return to_json(_to_nested_struct({"Envelope": envelope}))


def _to_nested_struct(fields: dict) -> Column:
    values = (
        _to_nested_struct(value) if isinstance(value, dict) else value
        for value in fields.values()
    )
    return struct(*(value.alias(name) for name, value in zip(fields, values)))
