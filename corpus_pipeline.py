"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last return rows of `docs` with their columns unchanged, regardless of column names. Every stage
processes text without truncation, accepts null or duplicate ids, and returns no rows on empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import recipe
from wedgework.llm.decontamination import drop_contaminated
from wedgework.llm.mixing import mix_sources
from wedgework.llm.simhash import drop_near_duplicates
from wedgework.llm.tables import read_table
from wedgework.llm.toxicity import toxicity_struct
from wedgework.plans.scratch import discard, materialize
from wedgework.session import build_session

TOKEN_FOLDER_KEY = "spark.wedgework.tokenFolder"


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold, including null or empty texts and duplicate rows."""
    lexicon = recipe.fit_toxicity_lexicon(spark, sf_dir)
    return docs.filter(
        toxicity_struct(F.col("text"), lexicon).score < recipe.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and empty texts share a cluster."""
    return drop_near_duplicates(docs, **recipe.SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows containing no benchmark item, including null or empty texts and duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, up to three copies each. Texts with no words are dropped."""
    return mix_sources(docs, recipe.source_weight(), **recipe.MIX_PARAMS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return the manifest.

    Null text is treated as empty. Files are written to the directory configured by
    `TOKEN_FOLDER_KEY`, or to scratch space if it is unset.
    """
    return recipe.export_tokens(docs, spark.conf.get(TOKEN_FOLDER_KEY, None))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        discard(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of input tables into `tokens` and their `manifest` below a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the results")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline").newSession()
    spark.conf.set(TOKEN_FOLDER_KEY, f"{args.output}/tokens")
    run(spark, args.input).write.parquet(f"{args.output}/manifest")


if __name__ == "__main__":
    main()
