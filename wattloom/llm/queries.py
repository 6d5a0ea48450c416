"""Corpus processing jobs. Each applies one operator to the tables in a data directory and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from wattloom.llm.captures import assemble_captures
from wattloom.llm.decontamination import find_contamination
from wattloom.llm.exact_dedup import ascii_lower, find_copies
from wattloom.llm.jaccard_join import cluster_by_jaccard
from wattloom.llm.personal_data import PersonalDataTagger
from wattloom.llm.personal_patterns import PATTERNS
from wattloom.llm.quality import QualityModel
from wattloom.llm.samples import is_held_out
from wattloom.llm.sentence_pieces import SentencePieceModel
from wattloom.llm.sharding import assign_shards
from wattloom.llm.token_counts import with_token_counts
from wattloom.llm.toxicity import ToxicityModel
from wattloom.llm.vocabulary_files import resolve_vocabulary_path
from wattloom.llm.warc import read_records, write_archives
from wattloom.scratch import materialize, new_scratch_path

N_SHARDS = 8
MIN_QUALITY = 0.3
TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 2048
COUNTING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size (bytes plus a separator) and checksum.

    Shards are balanced by row count and stratified by source. Changing the shard count reassigns all rows, so
    `grown_shard` is null.
    """
    text_bytes = _coalesce_text().cast("binary")
    document_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(document_stats, n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.fit(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Labels of `held_out` documents are never used."""
    return _select_predictions(
        fit_quality_model(spark, data_dir).score(
            read_table(spark, data_dir, "documents")
        ),
        MIN_QUALITY,
    )


def archive_and_report_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `out_dir`, read them back, and report each capture's payload.

    A revisit record takes its payload size and digest from the response record it refers to.
    """
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = assemble_captures(
        read_records(spark, archive_dir, with_payload=False)
    ).select(
        get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
        *(
            f"response.{name}"
            for name in (
                "record_id",
                "record_type",
                "refers_to",
                "payload_bytes",
                "payload_digest",
            )
        ),
    )
    captures = materialize(captures)
    responses = captures.filter("record_type = 'response'").drop("refers_to")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = captures.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = revisits.join(originals, "record_id").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 13-grams shared with the benchmark, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def build_personal_data_report(
    documents: DataFrame, training_data: DataFrame
) -> DataFrame:
    """Report each document's personal data: counts and a digest of the regex matches, plus all detected `spans`.

    `training_data` holds the labelled passages used to train the tagger; see `PersonalDataTagger.fit`.
    """
    tagger = PersonalDataTagger.fit(training_data)
    regex_kinds = [pattern.kind for pattern in PATTERNS]
    kinds = lit(
        regex_kinds + [kind for kind in tagger.kinds if kind not in regex_kinds]
    )
    regex_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def build_sort_key(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(array_position(kinds, span.kind), *fields)

    return tagger.find(documents).select(
        "doc_id",
        *map(count_matches, regex_kinds),
        sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(array_sort(transform("spans", build_sort_key))).alias("spans"),
    )


def find_case_insensitive_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest id in each group to be kept."""
    return find_copies(documents, ascii_lower(col("text")), keep="largest")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return find_case_insensitive_duplicates(read_table(spark, data_dir, "documents"))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and BPE token counts, and whether it exceeds the 2,048-token context window."""
    documents = read_table(spark, data_dir, "documents")
    with_sizes = documents.select(
        "doc_id", "text", octet_length(_coalesce_text()).cast("long").alias("n_bytes")
    )
    token_counts = with_token_counts(
        with_sizes, resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Labels of `held_out` documents are never used.

    The training labels supply the positive examples and the class prior. No text is used as a labelled negative.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    return _select_predictions(
        ToxicityModel.fit(documents, labels.filter("toxic = 1"), prior).score(
            documents
        ),
        TOXICITY_THRESHOLD,
    )


def encode_and_verify(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids and piece count, and whether decoding reproduces the original text."""
    model = SentencePieceModel.load(
        documents.sparkSession, resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    encoded = model.encode(documents.select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode all documents as SentencePiece ids."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), tokenizer_dir)


def _coalesce_text() -> Column:
    return coalesce("text", lit(""))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span["end"])
        ),
        ",",
    )
