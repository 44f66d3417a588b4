"""Queries that apply each operator to a whole corpus. Each takes a Spark session and the corpus folder."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.llm import bpe, secret_scan, warc
from schemewatch.llm.alignment import with_agreement, with_alignment
from schemewatch.llm.corpus import (
    Corpus,
    load_default_tokenizers,
    load_default_vocabulary,
)
from schemewatch.llm.decontamination import with_leaks
from schemewatch.llm.embedding_dedup import find_near_duplicate_embeddings
from schemewatch.llm.multi_index import find_nearest_neighbours
from schemewatch.llm.pseudonyms import pseudonymise
from schemewatch.llm.quality import fit_quality_model, with_quality
from schemewatch.llm.sentence_spans import remove_repeated_spans
from schemewatch.llm.simhash import near_duplicate_groups
from schemewatch.llm.toxicity import fit_severity_model, with_severity
from schemewatch.operators.frames import ensure_parallelism
from schemewatch.storage.scratch import checkpoint, new_scratch_path, temporary_folder

PSEUDONYM_KEY_SETTING = "spark.schemewatch.pseudonym.secret"
_DEMO_KEY = "trial runs only"
_log = logging.getLogger(__name__)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).table("documents").select("doc_id", "text")


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(_read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with names and numbers changed."""
    return with_leaks(
        _read_repartitioned_documents(spark, folder),
        Corpus(spark, folder).table("benchmark"),
    ).drop("text")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    docs = _read_repartitioned_documents(spark, folder)
    return with_severity(
        docs, fit_severity_model(docs, Corpus(spark, folder).severity_ratings())
    ).drop("text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, folder), load_default_vocabulary(), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key configured under PSEUDONYM_KEY_SETTING.

    If it is unset, fall back to a public demo key and record this in each row's `key_kind`.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    key_kind = "public" if key == _DEMO_KEY else "own"
    return pseudonymise(_read_documents(spark, folder), key).withColumn(
        "key_kind", F.lit(key_kind)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_spans(_read_repartitioned_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_repartitioned_documents(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per rule, a digest of those spans, and all spans including random tokens."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(parts, ",")

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.with_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back with the salvage reader, and return each page's metadata.

    The archives are temporary. If any bytes are corrupt, a quarantine log is persisted and its path is logged.
    """
    with temporary_folder(spark, "warc") as temp_dir:
        warc.write_archives(
            Corpus(spark, folder).table("pages"), f"{temp_dir}/archives"
        )
        entries = checkpoint(
            warc.read_archives(spark, f"{temp_dir}/archives").drop("payload")
        )
    if not warc.select_gaps(entries).isEmpty():
        warc.select_gaps(entries).write.parquet(
            quarantine_path := new_scratch_path(spark, "quarantine")
        )
        _log.warning("some archived pages were lost; see %s", quarantine_path)

    columns = {
        "page_id": warc.field(warc.PAGE_ID_FIELD).cast("bigint"),
        "payload_bytes": F.col("payload_bytes"),
        "payload_digest": F.col("payload_digest"),
    }
    is_revisit = warc.field("WARC-Type") == "revisit"
    return warc.with_originals(warc.select_records(entries), **columns).select(
        columns.pop("page_id").alias("page_id"),
        *(
            F.when(is_revisit, F.col("original")[name]).otherwise(col).alias(name)
            for name, col in columns.items()
        ),
        warc.field("WARC-Type").alias("record_type"),
        F.col("original.page_id").alias("refers_to"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be well-formed prose."""
    docs = _read_repartitioned_documents(spark, folder)
    return with_quality(
        docs,
        fit_quality_model(docs, Corpus(spark, folder).quality_ratings()),
        min_grade=1,
    ).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours in the corpus for each vector whose id is divisible by 100."""
    vectors = Corpus(spark, folder).table("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.95), its group, and whether it is kept."""
    return find_near_duplicate_embeddings(
        Corpus(spark, folder).table("embeddings")
    ).vectors


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = with_alignment(
        _read_repartitioned_documents(spark, folder),
        load_default_tokenizers(),
        [*count_cols, "groups", "id_pairs"],
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = with_agreement(aligned.select("doc_id", *count_cols, "id_pairs", digest))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")
