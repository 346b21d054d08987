"""Reports over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fill_in_middle import fill_in_middle, original_text
from .language_id import identify_language, learn_languages
from .language_model import score_texts
from .near_duplicates import near_duplicates
from .packing import pack, token_pieces
from .personal_data import KINDS, find_personal_data, label_by_patterns, learn_tagger
from .repeated_lines import drop_repeated_lines
from .source_terms import source_divergence
from .subwords import sampled_segmentations
from .tables import falls_in
from .top_matches import top_matches
from .url_rules import judge_urls
from .vector_duplicates import vector_duplicates
from .vectors import usable
from .web_archive import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is kept out of training to measure the model."""
    docs = _table(spark, data_dir, "documents")
    held_out = falls_in(F.col("doc_id"), 3, 1)
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, data_dir, "documents")
    model = learn_tagger(label_by_patterns(docs))
    found = docs.select("doc_id", find_personal_data(F.col("text"), model).alias("found")).select("doc_id", "found.*")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("long")

    place = {kind: i for i, kind in enumerate(KINDS)}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    every = F.transform(
        F.array_sort(F.transform(F.concat("matched", "added"), lambda s: F.struct(order[s["kind"]].alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(listed(F.col("matched")), 256).alias("base_sha256"), listed(every).alias("spans"))


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in steps of 1/64."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    usable_rows = _table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = usable_rows.select("vec_id", whole.alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"), 20)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding and how many others it links with."""
    return vector_duplicates(_table(spark, data_dir, "embeddings"))


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, and the rule or path template that says so."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list every capture read back from them, in the order of the merged index."""
    captures = archive_pages(_table(spark, data_dir, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range_no", "position")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the others; a fifth of them is kept out of training."""
    held_out = falls_in(F.col("doc_id"), 5, 1)
    docs = _table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))


def document_segmentations(spark: SparkSession, data_dir: str, samples: int = 2) -> DataFrame:
    """Distinct sampled segmentations of every document, and whether decoding restores its text."""
    found = sampled_segmentations(_table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"), samples)
    return found.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("ids").alias("ids_crc32"), "log_prob", "inclusion", "restored")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat an earlier document's, and a digest of the text without them."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document is cut to fill in its middle, with digests of the result and of the text restored from it."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that each prefers."""
    return source_divergence(_table(spark, data_dir, "documents"))
