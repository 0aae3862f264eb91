"""Defaults and helpers shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe, curriculum, toxicity
from pricelake.llm.frames import with_session_defaults

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# All sources start with equal weight and then diverge, giving mean weights of 1, 2 and 3.
SCHEDULES = [[2, 0], [2, 2], [2, 4]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the dataset directory."""
    return with_session_defaults(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string is ``fold`` mod ``num_folds``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return is_in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    return toxicity.fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))


def build_mixing_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a curriculum from ``SCHEDULES`` with a corpus-sized budget and at most three epochs."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.plan_curriculum(
        docs, schedules, size, budget_share=1.0, max_epochs=3
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load BPE ranks from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.read_ranks(Path(tokenizer_dir, VOCABULARY_FILE))
