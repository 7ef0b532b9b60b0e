"""Production operator settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework.llm.tables import read_table
from wedgework.llm.token_files import read_token_files, write_token_files
from wedgework.llm.toxicity import Lexicon, fit_lexicon
from wedgework.plans.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.5
N_FOLDS = 5
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"budget": 1.0, "max_copies": 3}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def is_held_out() -> Column:
    """Return whether a document is held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def fit_toxicity_lexicon(spark: SparkSession, input_dir: str) -> Lexicon:
    """Fit the lexicon on the labeled documents in `input_dir`, excluding the holdout set."""
    train_labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return fit_lexicon(read_table(spark, input_dir, "documents"), train_labels)


def source_weight() -> Column:
    """Assign `SOURCE_WEIGHTS` round-robin to sources sorted by code point, with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]


def export_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back a manifest of `(doc_id, start, n_tokens, ids_crc32)`.

    The tokenizer is loaded from the directory in the `TOKENIZER_DIR` environment variable. If
    `output_dir` is omitted, files are kept in shared scratch space for the application's lifetime.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, output_dir, tokenizer_path, end_id=EOS_TOKEN_ID)
    tokens = read_token_files(docs.sparkSession, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
