"""Predefined corpus queries. Each applies one operator to a whole table of a dataset.

Where the operator outputs text or a list of tokens, the query reports its size and digest,
which is enough to compare two runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    bpe,
    curriculum,
    language,
    multi_index,
    quality,
    recipes,
    sharding,
    simhash,
    substrings,
)
from pricelake.llm.recipes import read_table
from pricelake.llm.words import normalize_whitespace, word_count
from pricelake.runtime import materialize

SHARDS = 40
RECORD_HEADER_BYTES = 16
NEIGHBOURS = 20
QUERY_ID_STEP = 20


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 byte-balanced shards, keeping identical texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        records, ["text_hash", "doc_id"], F.col("size"), SHARDS
    )
    shard_exprs = ["'bytes' as law", "shard", "slot", "int(null) as grown_shard"]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and group, linked by Hamming distance <= 3."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = recipes.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    is_holdout = recipes.is_toxicity_holdout().alias("held_out")
    return model.score(docs, threshold=0.3).select(
        "doc_id", is_holdout, "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, and flags for failing a base rule and passing all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.greatest(*[rule.rejects(F.col) for rule in quality.BASE_RULES])
    evaluated = quality.evaluate_quality(docs, report=count_cols)
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(
        docs, recipes.load_vocabulary(), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4 as n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(vectors, NEIGHBOURS)
    return index.search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contributed word count and first position in the training order."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = materialize(recipes.build_mixing_plan(doc_sizes, F.col("size")))
    occurrences = curriculum.build_training_order(plan).unionByName(
        plan, allowMissingColumns=True
    )
    report_cols = ["doc_id", "size", "source_size", "target"]
    doc_usage = occurrences.groupBy(*report_cols, "source", "ordinal").agg(
        (F.count("position") * F.col("size")).alias("taken"),
        F.min("position").alias("first_position"),
    )
    return doc_usage.select(*report_cols, "taken", "source", "first_position")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows; return each document's word counts and remaining-text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_repeated_passages(docs, window_words=50)
    kept_sha256 = F.sha2(normalize_whitespace(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using a model trained with one third of them held out."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = recipes.is_in_fold(1, 3)
    model = language.fit_languages(docs.filter(~is_holdout))
    texts = docs.select("doc_id", is_holdout.alias("held_out"), "text")
    return language.identify_languages(texts, model).drop("text")
