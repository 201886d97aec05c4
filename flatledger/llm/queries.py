"""The corpus operators applied to whole tables, with production parameters.

Each function takes (spark, tables_dir), the folder holding `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm import (
    best_fit_packing,
    centroid_clusters,
    language_id,
    permutation_index,
    phrase_dedup,
    quality_rules,
    shard_tree,
    simhash_near_dedup,
    source_mixing,
    suffix_array_dedup,
    token_files,
    toxicity,
    whitening,
)
from flatledger.llm.common import stored
from flatledger.sources.tables import read_table


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether it and its source are good enough to keep."""
    judged = quality_rules.judge(spark, read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", "m.*", "base_failed", "host_rejected", "kept")


#: Share of tokens per domain and, in each domain, per language; sources in a language share alike.
MIX_WEIGHTS = {
    ("web",): 0.6,
    ("reference",): 0.4,
    **{(d, lang): w for d in ("web", "reference") for lang, w in {"en": 0.6, "fr": 0.15, "de": 0.15, "es": 0.1}.items()},
}


def domain_of(source: Column) -> Column:
    """`src0` to `src9` are crawled web sources; the others are reference collections."""
    return F.when(source.rlike("^src[0-9]$"), "web").otherwise("reference")


def mix_levels() -> dict[str, Column]:
    return {"domain": domain_of(F.col("source")), "language": F.col("lang"), "origin": F.col("source")}


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to use, and how often, so that the corpus has the target mix."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = source_mixing.mix(spark, docs, mix_levels(), MIX_WEIGHTS, carry=["doc_id"], seed=17)
    return mixed.select("row.doc_id", "domain", "language", "origin", "n_tokens", "epoch")


def vocabulary() -> str:
    """The vocabulary file that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or piece of one, lies in training sequences of 4096 tokens."""
    return best_fit_packing.pack(spark, read_table(spark, tables_dir, "documents"), vocabulary())


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files; return what they hold for each document."""
    return token_files.round_trip(spark, read_table(spark, tables_dir, "documents"), vocabulary())


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    found = simhash_near_dedup.near_duplicates(spark, read_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return permutation_index.nearest(spark, vectors, F.col("vec_id") % 100 == 0)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(~language_id.held_out(F.col("doc_id")))
    model = language_id.train(known.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels of four fifths."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~language_id.held_out(F.col("doc_id")))
    lexicon = toxicity.learn(
        spark, docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic")
    )
    held_out = language_id.held_out(F.col("doc_id")).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, lexicon).select("doc_id", held_out, "score", predicted)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents")
    left = suffix_array_dedup.remove_repeats(spark, docs, width=400, keep_first=False)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return left.select("doc_id", "n_bytes", "n_removed", n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 20-word phrases that occur earlier."""
    left = phrase_dedup.remove_phrases(spark, read_table(spark, tables_dir, "documents"), width=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened coordinates on the four strongest components.

    A deviation beyond 64 bits is null.
    """
    white = whitening.whiten(spark, read_table(spark, tables_dir, "embeddings"), k=4, scale=256)
    return white.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with every cluster's inertia and a digest of its centroid."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found, centroids = centroid_clusters.cluster(spark, vectors, length=64, k=8, rounds=10, seed=3, scale=1024)
    found = stored(spark, found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster([F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))]).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids.tolist()]).alias("centroid_sha256"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 24 shards each document is in, and which it would be in with one more."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + F.lit(8)).cast("long").alias("size")
    sized = docs.select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shard_tree.deal(sized, shard_tree.even_tree(24), grown=shard_tree.even_tree(25))
    return dealt.select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
