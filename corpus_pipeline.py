"""Turns raw documents into token ids for training, in five stages.

The stages are toxicity filtering, near-duplicate removal, substring deduplication, source mixing
and tokenization. Each stage is materialized as Parquet under ``spark.checkpoint.dir`` and read
back by the next one, so losing an executor only reruns its in-flight tasks. Every stage except
the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe, curriculum, recipes, simhash, substrings
from pricelake.llm.frames import pack_columns, unpack_columns
from pricelake.llm.words import text_or_empty, word_count
from pricelake.runtime import build_session, materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.3, using a model trained on the dataset's ``labels``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    labels = recipes.read_table(spark, sf_dir, "labels")
    return recipes.train_toxicity_model(docs, labels).drop_toxic(docs, threshold=0.3)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each cluster.

    Exact duplicate rows form one cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows that also occur in a document with a smaller id.

    Rows with every word removed are dropped, and ``n_chars`` is recomputed for shortened texts.
    All other rows, including those with null text, are unchanged.
    """
    packed = pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped = substrings.remove_repeated_passages(packed, window_words=50)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    filtered = deduped.filter("n_removed < greatest(n_words, 1)").withColumn(
        "n_chars", n_chars
    )
    return unpack_columns(filtered, "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows in training order, each sampled 0 to 3 times according to the mixing plan.

    A null source is treated as its own source. Texts with no words contribute nothing to the mix
    and are excluded.
    """
    packed = pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_columns(
        curriculum.build_training_order(
            recipes.build_mixing_plan(packed, word_count("row.text"))
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a flag for whether the tokens decode back to the text.

    ``position`` is the row's index in the stored training order. Null text produces no tokens.
    """
    ordered = curriculum.restore_training_order(
        pack_columns(docs, text=text_or_empty())
    )
    encoded = bpe.encode_texts(
        ordered, recipes.load_vocabulary(), ["token_ids", "decoded"]
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trips": F.col("decoded") == F.col("text").cast("binary"),
        }
    )
    return unpack_columns(encoded, "position", "token_ids", "n_tokens", "round_trips")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` of a dataset."""
    docs = recipes.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
