"""From raw documents to packed training sequences, in four stages.

Each stage works on what the one before kept, written as Parquet in the session's
shared folder. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import jobs, packing, quality, repeated_windows, simhash, tokens
from tierlake.llm.frames import id_key
from tierlake.session import fresh_folder


READ = ("doc_id", "text")


def _set_aside(docs: DataFrame) -> DataFrame:
    """Documents with their other columns in one, ``others``, where no operator's own column can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(*others or [F.lit(None)]).alias("others"))


def _brought_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`_set_aside` has made."""
    return rows.select(*(F.col(c if c in READ else f"others.`{c}`") for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge(_set_aside(docs), jobs.table(spark, sf_dir, "labels"))
    return _brought_back(judged.where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Ids may repeat or be missing, so rows are numbered and the numbers stored with them.
    Of equal ids the first row stays; a missing id counts as the largest.
    """
    folder = fresh_folder(spark, "numbered-documents")
    _set_aside(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    keyed = rows.select(F.struct(id_key("doc_id").alias("id"), "_row").alias("key"), "text")
    copies = simhash.near_duplicates(keyed, id_column="key").where("key > component_id").select("key._row")
    return _brought_back(rows.join(copies, "_row", "left_anti"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 13 words that an earlier one has.

    The kept words of a changed document are joined by spaces; others stay as they are.
    """
    cut = repeated_windows.remove_repeated_windows(_set_aside(docs))
    changed = F.col("n_removed") > 0
    size = F.when(changed, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("others.n_chars"))
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    return _brought_back(cut.withColumns({"text": text, "others": F.col("others").withField("n_chars", size)}), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids, placed in sequences of 4096 tokens.

    Only the lengths are packed; the ids are stored once and join their places at the end.
    """
    folder = fresh_folder(spark, "token-pieces")
    pieces = tokens.token_pieces(docs.select(*READ), jobs.vocabulary("word_bpe_49k.json"))
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    placed = packing.pack(pieces.select("_piece", "length")).drop("length")
    return pieces.join(placed, "_piece").drop("_piece")


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
