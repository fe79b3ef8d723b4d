"""Ready-made runs of the operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.llm import chat, embeddings, licenses, packing, personal, pieces, quality, search, secrets, simhash, warc, whitening
from mavuno.llm import token_counts as counts
from mavuno.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents")
    model = quality.fit_line_model(docs, table(spark, folder, "labels"))
    found = docs.select("doc_id", quality.assess(docs["text"], model).alias("found"))
    return found.select(
        "doc_id",
        *(f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality.base_failed(F.col("found")).alias("base_failed"),
        quality.kept(F.col("found")).alias("kept"),
        "found.n_lines",
        "found.content_lines",
        "found.content_words",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each form, and where they stand."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    by_form = secrets.span_text(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(by_form, 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counts.token_count(docs["text"], tokenizer or tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document."""
    templates = licenses.NAMES + licenses.NOTICES
    found = licenses.license_spans(table(spark, folder, "documents"), templates)
    names = F.filter("spans", lambda s: s["template"] < len(licenses.NAMES))
    starts = F.transform(names, lambda s: s["start"])
    label = F.array(*(F.lit(t.label) for t in templates))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.element_at(label, s["template"] + 1)))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written under the session's shared folder."""
    pages = table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    archives = new_run_dir(spark, "warc")
    index = warc.write_archives(pages, archives)
    found = warc.read_records(index, archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    found = embeddings.near_vectors(table(spark, folder, "embeddings"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation in chat format."""
    return chat.format_chats(table(spark, folder, "conversations"))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the length of the text they decode to."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, folder, "documents"), model)
    decoded = F.length(pieces.decode(F.col("ids"), model)).cast("long")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), decoded.alias("n_decoded"), "ids")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, whitened; entries are taken in steps of 1/1024."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x).cast("long") + 100_000)
    return whitening.whiten(rows.filter(finite).select("vec_id", steps.alias("vector")), "vector")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each form, and where it stands."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal.personal_spans(docs["text"], personal.fit_tagger()).alias("spans"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    by_form = personal.span_text(F.filter("spans", lambda s: s["kind"].isin(*personal.FORMS)))
    return found.select(
        "doc_id", *map(of_kind, personal.FORMS), F.sha2(by_form, 256).alias("base_sha256"), personal.span_text(F.col("spans")).alias("spans")
    )
