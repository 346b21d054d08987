import zlib

import numpy as np
import pytest
from corpora import DOCUMENTS, ODD_TEXTS, assert_matches_sql, rows
from pyspark.sql import functions as F

from botsight.llm import queries
from botsight.llm import repeated_lines as rl
from botsight.llm.corpus_sql import KEPT_LINES_SQL

SHARED = "A line that many share"


def kept(docs):
    found = rl.drop_repeated_lines(docs)
    return found.select("doc_id", "lines.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def test_lines_of_the_first_document_stay(spark):
    texts = [f"own words 0\n{SHARED}\n  {SHARED.upper()}\t\nshort\nshort", f"{SHARED} \nshort\nown words 1", "own words 2", SHARED]
    docs = spark.createDataFrame(rows(texts), DOCUMENTS)
    found = {r["doc_id"]: (r["text"], *r["lines"]) for r in rl.drop_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 5, 0), 1: ("short\nown words 1", 3, 1), 2: ("own words 2", 1, 0), 3: ("", 1, 1)}


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_a_line_in_every_document_over_many_partitions(spark, partitions):
    """Partitions that hold nothing but one line must still know its first document."""
    texts = ["\n".join([SHARED] * (i % 3) + [f"line number {i} of its own", SHARED, "x" * (i % 12)]) for i in range(400)]
    docs = spark.createDataFrame(rows([*ODD_TEXTS, *texts, *ODD_TEXTS]), DOCUMENTS).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert_matches_sql(kept(docs), KEPT_LINES_SQL, docs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_rows_missing_ids_and_other_columns(spark):
    """Rows of one id are one document, rows without an id keep all, and names the operator uses may be taken."""
    data = [(1, SHARED, "a"), (1, SHARED, "b"), (1, f"x\n{SHARED}", "c"), (None, SHARED, "d"), (2, SHARED, "e"), (2, None, "f")]
    docs = spark.createDataFrame(data, "doc_id long, text string, keep string").withColumn("row_key", F.lit(7))
    found = {r["keep"]: (r["text"], r["row_key"]) for r in rl.drop_repeated_lines(docs).collect()}
    assert found == {"a": (SHARED, 7), "b": (SHARED, 7), "c": (f"x\n{SHARED}", 7), "d": (SHARED, 7), "e": ("", 7), "f": (None, 7)}
    assert rl.drop_repeated_lines(docs.where("false")).count() == 0


def test_bitmaps_replace_texts(spark):
    docs = spark.createDataFrame(rows([SHARED, f"a\n{SHARED}\nb"]), DOCUMENTS)
    (row,) = rl.line_bitmaps(docs).collect()
    assert np.unpackbits(np.frombuffer(zlib.decompress(row["keep"]), np.uint8)).tolist() == [1, 0, 1, 1, 1, 1, 1, 1]


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert_matches_sql(queries.document_repeated_lines(spark, sf001), KEPT_LINES_SQL, docs)
