"""The corpus jobs: each takes a session and a data folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    contamination, disclosure, harmonic, language, licenses, lines, manifest, packing, quality, sharding, simhash, urls, whitening,
)
from courtside.llm.tables import stored

#: Host, path prefix and verdict of the standing URL rules; a rule holds for its host and all subdomains.
URL_RULES: list[tuple[str, str, str]] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, the rules it breaks, and whether it is kept."""
    judged = quality.judge(_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), F.concat_ws(",", "broken").alias("broken"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and from how many items."""
    found = contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mentions and wordings of each document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    starts = F.transform("mentions", lambda m: m["start"])
    labels = lambda spans: F.concat_ws(",", F.sort_array(F.array_distinct(F.transform(spans, lambda m: m["label"]))))
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("mentions")).alias("base_labels"), labels(F.concat("mentions", "wordings")).alias("labels"),
        F.coalesce(F.try_divide("licensed_words", "n_words"), F.lit(0.0)).alias("score"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """A shard and slot for each document, along a curve through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, ["lang", "source", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data, and of terms that disclose it, in each document, and a digest of the text without them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = disclosure.sanitise(docs, stored(disclosure.find_disclosures(docs), "disclosures"), "spans")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of the text that stays."""
    done = lines.dedup_lines(_table(spark, data_dir, "documents"))
    return done.select("document.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, from a model that a quarter of the documents never taught."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    field = language.fit_field(language.training_passages(docs.where("not held_out")))
    return language.identify(docs, field).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest)).alias(digest)


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a copy of it still fits.

    The copies checked have lost their capitals in every third document, by a checksum of its id.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    copy = F.when(altered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    proofs = manifest.prove(_table(spark, data_dir, "documents"), [*fields, "text"], manifest.record_digest([*fields, copy]))
    return proofs.select(
        "doc_id", _hex("leaf"), _hex("subroot"), _hex("root"), F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), _hex("folded_root"), "verified",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the leading 32 components."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, cut into pieces and placed in sequences of one length."""
    placed = harmonic.pack_tokens(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
