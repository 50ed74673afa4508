"""The text operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and returns one row per document, page,
piece or result. Texts are reported by their hashes, so that results can be
compared and stored without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import archives, packing, pieces, quality, repeated_bytes, repeated_windows, search, simhash, token_files, tokens, urls, whitening
from tierlake.session import fresh_folder

# Hosts and paths to crawl or not; the longest that fits decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether the quality rules keep it."""
    return quality.judge(_texts(spark, folder), table(spark, folder, "labels")).drop("text")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = tokens.token_pieces(_texts(spark, folder), vocabulary("word_bpe_49k.json"), keep_ids=False)
    return packing.pack(pieces.drop("ids"))


def drop_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 13 words that an earlier one has are gone."""
    cut = repeated_windows.remove_repeated_windows(_texts(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its group of near copies."""
    return simhash.near_duplicates(_texts(spark, folder))


def drop_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once strings of 400 bytes that occur elsewhere are gone."""
    cut = repeated_bytes.remove_repeated_bytes(_texts(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by a rule or else by what the rules have taught."""
    return urls.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's SentencePiece ids and of the text that they decode to."""
    model = vocabulary("piece_bpe_32k.model")
    coded = pieces.decode(pieces.encode(_texts(spark, folder), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in packages and list the records that are read back from them."""
    packages = archives.write(table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(.*)>$', 1) AS bigint)")
    return archives.read(packages).select(page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to each vector whose id is divisible by 50."""
    vectors = search.quantise(table(spark, folder, "embeddings"))
    return search.top_k(vectors, vectors.where("id % 50 = 0"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of each document lie in the files that hold those of the corpus."""
    files = token_files.write(_texts(spark, folder), vocabulary("byte_bpe_50k.json"), fresh_folder(spark, "token-ids"))
    return token_files.read(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, with what each explains."""
    vectors = whitening.quantise(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    learned = whitening.fit(vectors)
    found = whitening.apply(vectors, learned).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(v) / learned.total) for v in learned.values)).cast("array<double>")
    numbers = {"component": F.col("place") + 1, "n": F.lit(learned.n).cast("long"), "explained": F.get(explained, F.col("place")), "identity_error": F.lit(learned.identity_error)}
    return found.withColumns(numbers).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
