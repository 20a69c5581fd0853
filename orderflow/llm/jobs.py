"""Named jobs over the ``documents`` table; each takes ``(spark, data_dir)`` and returns a DataFrame.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import alignment, byte_bpe, divergence, exact_dedup, long_repeats, packing, quality, sharding, simhash, substring_dedup, token_counts
from orderflow.llm.storage import free_name, stored
from orderflow.session import new_run_dir
from orderflow.sources.tables import read_table

SHARDS = 40
RECORD_BYTES = 16
TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2
JUDGED = ("text", "lang", "source", "n_chars")


def _file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, the shards near equal in bytes, and its place in the shard (``slot``).

    A record's size is its text in UTF-8 plus a fixed overhead.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    records = stored(sharding.with_slot(records, ["doc_id", "size", "text_crc32"], slot="virtual_slot"), "shards")
    slot_map = sharding.assign_slots(sharding.slot_totals(records, "size", "virtual_slot"), shards)
    slot_map = sharding.write_slot_map(slot_map, new_run_dir(spark, "slot_map"), version=1)
    placed = sharding.number_in_shard(records, slot_map, ["doc_id", "size", "text_crc32"], "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("number").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(_file(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, "text", ranks).drop("text")
    decoded = byte_bpe.decode(encoded, "ids", ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def _packed(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = token_counts.read_tokenizer(_file(tokenizer_dir, "word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, "text", ["doc_id"], tokenizer, END_OF_DOCUMENT)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return _packed(read_table(spark, data_dir, "documents"), tokenizer_dir)


def _quality_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Good documents are of quality and free of toxic language, each judged on its own."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", (1 - F.col("toxic")).alias("harmless"))
    terms = {"content": quality.content_terms("text"), "page": quality.page_terms(["lang", "source"], ["n_chars"])}
    return quality.train(docs, labels, "doc_id", terms, ("quality", "harmless"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, the two views behind it, and whether it passes as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", *JUDGED)
    scored = _quality_model(docs, spark, data_dir).score_trained()
    return scored.select("doc_id", "quality_score", "good", "content_odds", "page_odds")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_groups(read_table(spark, data_dir, "documents"), "text", "doc_id")
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside, and how many there are of it."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"), "text", "doc_id").withColumnRenamed(
        "digest", "text_sha256")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the limit of one context."""
    tokenizer = token_counts.read_tokenizer(_file(tokenizer_dir, "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, "text", tokenizer)
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs, "text", "doc_id")
    words = F.trim(exact_dedup.one_spaced(F.col("text")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return divergence.audit(read_table(spark, data_dir, "documents"), "text", "lang", "source")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document, and how common its links are."""
    files = [alignment.read_file(_file(tokenizer_dir, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text", *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select("doc_id", *alignment.COUNTS, digest.alias("groups_sha256"), "pairs", "times")
    return alignment.score_links(aligned, alignment.vocabulary_size(files[1]))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 bytes that occur more than once, and a digest of the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = long_repeats.remove_long_repeats(docs, "text", "doc_id")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the quality classifier rejects."""
    whole = docs.select(F.struct("*").alias("document"), *JUDGED)
    return _quality_model(docs, spark, data_dir).score(whole).where("good").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document for each text."""
    return exact_dedup.drop_copies(docs, "text", "doc_id")


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document for each group of near duplicates."""
    return simhash.drop_near_copies(docs, "text", "doc_id")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without passages of 20 or more words that an earlier document has; ``n_chars`` follows the text."""
    counts = [free_name(docs, name) for name in ("n_words", "n_removed")]
    cut = substring_dedup.remove_repeats(docs, "text", "doc_id", n_words=counts[0], n_removed=counts[1]).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of ``docs`` lies in training sequences."""
    return _packed(docs, None)
