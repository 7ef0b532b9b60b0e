"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 2.4 contributes two copies of every document, plus a third with
probability 0.4. With independent draws, the deviation from the target would grow with source size.
Instead, undecided documents are paired, and mass (expected word count) is randomly transferred
between them until one is selected or rejected; the other carries over to the next pair. This
preserves both the total mass and each document's inclusion probability.

Each small group reduces to one undecided document, and these are regrouped at the next level, so
even the largest source is a tree reduction with bounded steps. Only built-in Spark functions are
used.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.frames import (
    write_scratch_table,
    unique_column_name,
    join_annotations,
)
from wedgework.plans.aggregates import union_all
from wedgework.plans.joins import hashed
from wedgework.plans.scratch import discard, materialize, materialize_with_count
from wedgework.plans.skew import KeyProfile, profile_keys

# Mean number of documents per group in the reduction tree.
FAN_IN = 64


def assign_copies(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and `copies`.

    `weight` is evaluated on one `(source, source_size)` row per source; null or negative weights
    count as 0. `budget` times the total word count is allocated to sources by weight. Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. Each
    source's sampled word count is within half a document of its target. Results depend only on the
    rows and `seed`, not on row order.

    All rows are returned, and the four columns replace any with the same name. Null is treated as a
    separate source. Texts that are null or have no words get zero copies. Ids may be null or
    duplicated. Rows with the same id, source and text are sampled together as one longer document.
    Documents are never split or truncated, and empty input produces empty output.
    """
    docs, annotation_col = _with_sampling_decisions(
        docs, weight, budget, max_copies, seed
    )
    names = ("size", "source_size", "target", "copies")
    return docs.withColumns({name: F.col(annotation_col)[name] for name in names}).drop(
        annotation_col
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs`, unchanged, the number of times computed by `assign_copies`."""
    docs, annotation_col = _with_sampling_decisions(
        docs, weight, budget, max_copies, seed
    )
    copy_col = unique_column_name(docs, "copy")
    copies = F.explode(F.array_repeat(F.lit(0), F.col(annotation_col).copies))
    return docs.withColumn(copy_col, copies).drop(annotation_col, copy_col)


def _with_sampling_decisions(
    docs: DataFrame, weight: Column, budget: float, max_copies: int, seed: int
) -> tuple[DataFrame, str]:
    join_key = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("source"), "text")
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    units, n_units = materialize_with_count(
        docs.select(
            join_key.alias("doc_key"), "doc_id", "source", n_words.alias("size")
        )
        .groupBy("doc_key", "doc_id", "source", "size")
        .agg(F.sum("size").alias("words"))
        .withColumn("source_key", F.xxhash64("source"))
    )
    sources = _compute_source_targets(units, weight, budget, max_copies)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    unit_rates = sources.join(units, sources.table, "source_key").withColumn(
        "rate", rate
    )

    levels = _run_pivotal_sampling(unit_rates.filter("rate % 1 > 0"), sources.largest)
    selected = union_all(
        *(level.select(F.explode("winners").alias("doc_key")) for level in levels)
    )
    decisions = write_scratch_table(
        unit_rates.join(
            hashed(selected.withColumn("extra", F.lit(1)), n_units), "doc_key", "left"
        )
        .withColumn("copies", F.expr("int(rate) + coalesce(extra, 0)"))
        .select("doc_key", "doc_id", "size", "source_size", "target", "copies")
    )
    discard(units, sources.table, *levels)
    return join_annotations(docs, decisions.hashed(), join_key)


def _compute_source_targets(
    units: DataFrame, weight: Column, budget: float, max_copies: int
) -> KeyProfile:
    """Return a key profile with `(source_key, n_units, source_size, target)` for each source."""
    sources = materialize(
        units.groupBy("source_key", "source")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("n_units"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr(f"if(weight > 0, {max_copies} * source_size, 0)"))
    )
    target = F.least("cap", _solve_words_per_weight(sources, budget) * F.col("weight"))
    targets = sources.select(
        "source_key", "n_units", "source_size", target.alias("target")
    )
    profile = profile_keys(targets, "source_key", "n_units")
    discard(sources)
    return profile


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find words per unit weight, redistributing excess until no more sources reach their cap."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= words_per_weight * F.col("weight")
        n_capped, words_left, weight_left = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped == prev_n_capped or not weight_left:
            return words_per_weight
        words_per_weight = max(words_per_weight, words_left / float(weight_left))
        prev_n_capped = n_capped


def _run_pivotal_sampling(
    undecided: DataFrame, max_source_units: int
) -> list[DataFrame]:
    """Materialize one table per tree level, whose `winners` are the keys that get an extra copy."""
    candidates = undecided.selectExpr(
        "source_key",
        "n_units",
        "struct(doc_key, double(words) AS words, words * (rate % 1) AS mass) AS player",
    )
    levels = []
    for depth in itertools.count(1):
        n_groups = F.ceil(F.col("n_units") / FAN_IN**depth)
        group = F.pmod(F.xxhash64("player.doc_key", F.lit(depth)), n_groups)
        outcomes = (
            candidates.groupBy("source_key", "n_units", group.alias("group"))
            .agg(F.sort_array(F.collect_list("player")).alias("players"))
            .select(
                "source_key",
                "n_units",
                _pivotal_sample_group(F.col("players"), depth).alias("outcome"),
            )
            .select("source_key", "n_units", "outcome.*")
        )
        if FAN_IN**depth >= max_source_units:
            # A source's last candidate cannot be paired, so select it if its probability is >= 0.5.
            last = F.expr(
                "if(2 * player.mass >= player.words, array(player.doc_key), array())"
            )
            return [
                *levels,
                materialize(outcomes.withColumn("winners", F.concat("winners", last))),
            ]
        levels.append(materialize(outcomes))
        candidates = levels[-1]


def _pivotal_sample_group(candidates: Column, depth: int) -> Column:
    """Reduce `candidates` to `(player, winners)`: the undecided candidate and the selected keys."""

    def make_state(pivot: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            pivot.withField("mass", mass).alias("player"), selected.alias("winners")
        )

    def pivotal_step(state: Column, candidate: Column) -> Column:
        pivot = state.player
        total = pivot.mass + candidate.mass

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            selected = F.array_append(state.winners, recipient.doc_key)
            return F.when(
                total >= recipient.words,
                make_state(donor, total - recipient.words, selected),
            ).otherwise(make_state(recipient, total, state.winners))

        # The pivot gets one of these two masses, with probabilities that preserve its expectation.
        high = F.least(pivot.words, total)
        low = total - F.least(candidate.words, total)
        draw = (
            F.xxhash64(pivot.doc_key, candidate.doc_key, F.lit(depth)) / 2.0**64 + 0.5
        )
        return F.when(
            draw * (high - low) < pivot.mass - low, transfer_mass(pivot, candidate)
        ).otherwise(transfer_mass(candidate, pivot))

    initial_state = make_state(
        candidates[0], candidates[0].mass, F.array().cast("array<bigint>")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )
