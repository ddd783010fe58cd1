"""Ready-made jobs over the corpus tables: ``(spark, root)`` to a result DataFrame.

Each reads ``<root>/<table>.parquet``, runs one operator over the whole table
and derives compact result columns from what the operator returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import alignment, byte_pairs, collocations, decontamination, html_text, language, near_duplicates, packing, quality, repeated_bytes, repeated_words, search, token_counts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > 512)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside repeated ten-word benchmark passages and the items they come from."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from four of five folds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    found = language.identify(docs, language.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from three of four folds of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    model = quality.learn_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in passages of 20 words seen earlier, and a digest of the rest."""
    kept = repeated_words.remove_repeated_words(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"), F.sha2("_kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes lie in strings of 100 bytes seen earlier, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), words_each=3, threshold="0.9")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each twentieth document by BM25, from all documents."""
    docs = _table(spark, root, "documents")
    asked = docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(docs, asked, k=10)


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and digests of its ids and of what they decode to."""
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(_table(spark, root, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return collocations.top_phrases(_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    aligned = alignment.align_tokens(_table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
