"""Bin-pack document pieces into as few sequences as possible, using exact-fit lookups on the remaining capacity.

The packing plan is built from a histogram of piece lengths, so its size depends on the capacity, not the corpus.
The plan assigns a position to the n-th piece of each length, and Spark ranks the pieces within each length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import broadcast_if_small, create_local_dataframe, materialized

PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces`. Each `length` must be from 1 to `capacity` inclusive.

    Sequence ids start at 0, and the pieces in a sequence are contiguous. Duplicate rows are packed separately.
    """
    # Materialize so row numbers are stable across task retries. Within a task, equal lengths are consecutive.
    numbered = materialized(
        pieces.drop("sequence_id", "offset")
        .select("length", F.struct("*").alias("piece"))
        .sortWithinPartitions("length")
        .withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    runs = numbered.groupBy("length", "task").agg(
        F.count("*").alias("pieces"), F.min("number").alias("first")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    runs = materialized(
        runs.select(
            "length",
            "task",
            "pieces",
            (preceding_count - F.col("first")).alias("shift"),
        )
    )

    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in runs.groupBy(valid_length).sum("pieces").collect():
        if length is None:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        counts[length] = count
    placements = create_local_dataframe(
        pieces.sparkSession,
        list(_iter_placements(plan_sequences(counts))),
        PLACEMENT_SCHEMA,
    )

    return (
        numbered.join(broadcast_if_small(runs), ["length", "task"])
        .select("length", "piece", (F.col("number") + F.col("shift")).alias("rank"))
        .join(F.broadcast(placements), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with `ids` concatenated in order and `pieces` recording each document's offset."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", concatenated_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def plan_sequences(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Return (packing pattern, sequence count) pairs, given the histogram `counts[length]` up to the capacity.

    Each sequence starts with the longest remaining piece. If up to three pieces fill the remaining capacity exactly,
    they complete it. Otherwise the best-fitting piece is added and the lookup is repeated.
    """
    inventory, plan = _LengthInventory(counts), []
    while inventory.counts.any():
        free_space, pattern = len(counts) - 1, Counter()
        selected = inventory.best_fit(free_space)
        while selected:
            for length in selected:
                inventory.take(length, 1)
            pattern.update(selected)
            free_space -= sum(selected)
            selected = inventory.complement(free_space) or inventory.best_fit(
                free_space
            )
        repeats = min(
            int(inventory.counts[length]) // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            inventory.take(length, repeats * per_sequence)
        plan.append((pattern, 1 + repeats))
    return plan


class _LengthInventory:
    """Remaining piece counts by length. `pairs[s]` and `triples[s]` count the ways two or three lengths sum to `s`."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.singles = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(counts)]

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            # a^3 - b^3 = (a - b)(a^2 + ab + b^2), for the generating polynomials with (a) and without (b) this length.
            old_singles = self.singles.copy()
            old_pairs = self.pairs.copy()
            tail_size = len(self.counts) - length
            self.singles[length] = 0
            cross_term = old_pairs - np.concatenate(
                [np.zeros(length, np.int64), old_singles[:tail_size]]
            )
            self.pairs[length:] -= (old_singles + self.singles)[:tail_size]
            self.triples[length:] -= (old_pairs + cross_term + self.pairs)[:tail_size]

    def best_fit(self, free_space: int) -> list[int]:
        """Return a list holding the longest available length that fits, or an empty list if none does."""
        return np.flatnonzero(self.singles[: free_space + 1])[-1:].tolist()

    def complement(self, free_space: int) -> list[int]:
        """Return the fewest lengths (up to three) summing to `free_space`. Prefer even splits to save short pieces."""
        if self.singles[free_space]:
            return [free_space]
        if self.pairs[free_space] and (pair := _pair(self.counts, free_space)):
            return pair
        if self.triples[free_space]:
            shortest = np.arange(free_space // 3, 0, -1)
            for third in shortest[
                self.singles[shortest] * self.pairs[free_space - shortest] > 0
            ].tolist():
                remaining_counts = self.counts.copy()
                remaining_counts[third] -= 1
                if pair := _pair(remaining_counts, free_space - third):
                    return [*pair, third]
        return []


def _pair(counts: np.ndarray, total: int) -> list[int]:
    shorter = np.arange(total // 2, 0, -1)
    available = shorter[
        (counts[shorter] > (2 * shorter == total)) & (counts[total - shorter] > 0)
    ].tolist()
    return [total - available[0], available[0]] if available else []


def _iter_placements(plan: list[tuple[Counter, int]]) -> Iterator[dict]:
    """Yield the rank range, first sequence id and first offset for each length in each packing pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, per_sequence in pattern.items():
            ranks = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + per_sequence * num_sequences,
            }
            yield {
                "length": length,
                **ranks,
                "each": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
