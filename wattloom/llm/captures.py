"""Assemble the WARC records of each HTTP transaction into one nested row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, *, max_companions: int = 1000) -> DataFrame:
    """Join the records from `read_records` on their WARC-Concurrent-To ids, including across files.

    Returns `capture_id`, `part`, the `response` record (or revisit or resource) and arrays of its `requests` and
    `metadata` records, sorted by id. A companion (request or metadata record) belongs to a response if either
    references the other, or if it references a request directly linked to that response. Unmatched companions form a
    capture with a null response. Records are deduplicated, and those without an id or of another type, such as
    warcinfo, are dropped.

    `part` is 0 unless a response has more than `max_companions` companions. To bound row size, they are then split
    across rows of about that many each, and only part 0 contains the response.
    """
    valid_records = records.filter(
        col("record_id").isNotNull()
        & col("record_type").isin(*RESPONSE_RECORD_TYPES, *COMPANION_RECORD_TYPES)
    )
    materialized = materialize(valid_records)
    nested = materialized.select(
        "record_id",
        struct("record_id", materialized.drop("record_id")["*"]).alias("record"),
    )
    is_response = col("record.record_type").isin(*RESPONSE_RECORD_TYPES)

    capture_ids = materialize(_resolve_companion_capture_ids(materialized))
    part_counts = capture_ids.groupBy("capture_id").agg(
        ceil(count("*") / max_companions).alias("n_parts")
    )
    capture_ids = capture_ids.join(
        broadcast_if_small(materialize(part_counts.filter("n_parts > 1"))),
        "capture_id",
        "left",
    )
    part = pmod(xxhash64("record_id"), coalesce("n_parts", lit(1))).cast("int")
    companions = nested.filter(~is_response).join(
        capture_ids.withColumn("part", part).hint("merge"), "record_id"
    )
    responses = nested.filter(is_response).select(
        col("record_id").alias("capture_id"), lit(0).alias("part"), "record"
    )

    def collect_records(record_type: str) -> Column:
        collected = collect_list(
            when(col("record.record_type") == record_type, col("record"))
        )
        return array_sort(
            collected, lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1)
        )

    capture_records = responses.unionByName(
        companions.select(*responses.columns)
    ).withColumn("id", col("record.record_id"))
    return (
        capture_records.dropDuplicates(["capture_id", "part", "id"])
        .groupBy("capture_id", "part")
        .agg(
            first(when(is_response, col("record")), ignorenulls=True).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def _resolve_companion_capture_ids(records: DataFrame) -> DataFrame:
    """Return distinct (`record_id`, `capture_id`) pairs for all request and metadata records. Only ids are shuffled."""
    links = records.select(
        "record_id", "record_type", explode_outer("concurrent_to").alias("named")
    )
    links = materialize(links.distinct())
    responses, companions = (
        links.filter(col("record_type").isin(*record_types))
        for record_types in (RESPONSE_RECORD_TYPES, COMPANION_RECORD_TYPES)
    )
    response_ids = responses.select(
        col("record_id").alias("named"), col("record_id").alias("capture_id")
    )
    response_refs = responses.select(
        "named", col("record_id").alias("capture_id")
    ).dropna()
    links_to_response = companions.join(response_ids.hint("merge"), "named").select(
        "record_id", "record_type", "capture_id"
    )
    links_from_response = companions.drop("named").join(
        response_refs.toDF("record_id", "capture_id").hint("merge"), "record_id"
    )
    direct_links = materialize(links_to_response.unionByName(links_from_response))

    unmatched = companions.join(direct_links.hint("merge"), "record_id", "left_anti")
    matched_requests = direct_links.filter(col("record_type") == "request").select(
        col("record_id").alias("named"), "capture_id"
    )
    indirect_links = (
        unmatched.withColumn("named", coalesce("named", "record_id"))
        .join(matched_requests.hint("merge"), "named", "left")
        .groupBy("record_id")
        .agg(coalesce(F.min("capture_id"), F.min("named")).alias("capture_id"))
    )
    return direct_links.drop("record_type").distinct().unionByName(indirect_links)
