"""Join sets on shared keys, verify their Jaccard similarity and cluster them, without shuffling candidate pairs.

A naive self-join on the keys would emit every pair in a large cluster of near-duplicates, once per shared key. Instead,
each set is assigned to one block of bounded size, usually co-located with similar sets. The key join only determines
which other blocks a set must probe. Pairs are generated and verified within tasks, which emit one row per set.

Counting a cluster's links requires all of its pairs, but finding its members does not. When only connected components
are needed, a linear first pass merges most of each large cluster into a core, within which no more pairs are compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from farehouse.llm.arrays import Ragged, concat_ranges
from farehouse.llm.frames import find_skewed_keys, with_split_counts
from farehouse.operators.graphs import connected_components
from farehouse.operators.graphs.labels import compose_labels
from farehouse.operators.scratch import Scratch

BLOCK_TOKENS = 2**17
# Fixed overhead added to each set's token count, which also bounds the number of sets in a block.
_SET_WEIGHT = 128
_VISITS_PER_RESIDENT = 2
# One in this many sets with a skewed hub key is replicated to a second task, to connect components across tasks.
_SETS_PER_SCOUT = 4
_FIRST_TRIALS = 8
_BLOCK_TASK_COLUMNS = (
    "block",
    "part",
    "node",
    "core",
    "copies",
    "size",
    "tokens",
    "keys",
    "n_indexed",
    "resident",
    "probes",
)


class Candidates(NamedTuple):
    """The rows that share a key with row `probe`, with the first shared key's positions and the required overlap."""

    probe: int
    others: np.ndarray
    probe_at: np.ndarray
    other_at: np.ndarray
    needed: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "Candidates":
        return Candidates(self.probe, *(column[selection] for column in self[1:]))


# Given each row's tokens as ascending ranks, builds a predicate for candidates that can reach the required overlap.
CandidateFilter = Callable[[Ragged], Callable[[Candidates], np.ndarray]]


def as_fraction(threshold: float) -> Fraction:
    """Validate a similarity threshold and convert it to a fraction for exact comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def _candidates(block: pa.Table, threshold: Fraction) -> Iterator[Candidates]:
    """Yield, per probe, earlier indexed rows that share a key and pass the length filter. Rows must ascend by size."""
    sizes = block["size"].to_numpy()
    keys = Ragged.from_lists(block["keys"])
    n_indexed = block["n_indexed"].to_numpy() * block["resident"].to_numpy()
    index = concat_ranges(keys.offsets[:-1], n_indexed)
    index = index[np.argsort(keys.values[index])]
    index_rows = keys.owners[index]
    starts, ends = (
        np.searchsorted(keys.values[index], keys.values, side)
        for side in ("left", "right")
    )
    numerator, denominator = threshold.as_integer_ratio()
    for probe in np.flatnonzero(block["probes"].to_numpy()).tolist():
        key_slice = slice(keys.offsets[probe], keys.offsets[probe + 1])
        counts = ends[key_slice] - starts[key_slice]
        hits = concat_ranges(starts[key_slice], counts)
        row_ids, first_hit = np.unique(index_rows[hits], return_index=True)
        is_candidate = (row_ids < probe) & (
            sizes[row_ids] * denominator >= sizes[probe] * numerator
        )
        if is_candidate.any():
            row_ids = row_ids[is_candidate]
            first_hit = first_hit[is_candidate]
            min_overlap = -(
                -numerator
                * (sizes[probe] + sizes[row_ids])
                // (numerator + denominator)
            )
            probe_pos = np.searchsorted(np.cumsum(counts), first_hit, "right")
            yield Candidates(
                probe,
                row_ids,
                probe_pos,
                index[hits[first_hit]] - keys.offsets[row_ids],
                min_overlap,
            )


class _JoinBlock:
    """One task's sets and their connected components, initialised from cores and merged as links are verified."""

    def __init__(
        self, rows: pa.Table, threshold: Fraction, filters: tuple[CandidateFilter, ...]
    ):
        rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
        tokens = Ragged.from_lists(rows["tokens"])
        vocabulary, ranks = np.unique(
            tokens.values.view(np.uint64), return_inverse=True
        )
        self._sets = Ragged(ranks, tokens.offsets)
        self._copies = rows["copies"].to_numpy()
        self._candidates = _candidates(rows, threshold)
        self._tests = [build_predicate(self._sets) for build_predicate in filters]
        self._holder = np.full(len(vocabulary), -1, np.int32)
        self._names = pc.coalesce(rows["core"], rows["node"]).to_numpy()
        _, self._first_named, inverse = np.unique(
            self._names, return_index=True, return_inverse=True
        )
        self._roots = self._first_named[inverse]

    def _link(self, candidates: Candidates) -> np.ndarray:
        """Return the candidates that reach the required overlap, and merge their components with the probe's."""
        for predicate in self._tests:
            candidates = candidates.where(predicate(candidates))
        self._holder[self._sets[candidates.probe]] = candidates.probe
        tokens = self._sets.take(candidates.others)
        overlaps = np.add.reduceat(
            self._holder[tokens.values] == candidates.probe,
            tokens.offsets[:-1],
            dtype=np.int32,
        )
        matches = candidates.others[overlaps >= candidates.needed]
        merge_mask = np.zeros(len(self._sets), bool)
        merge_mask[self._roots[matches]] = merge_mask[self._roots[candidates.probe]] = (
            True
        )
        self._roots[merge_mask[self._roots]] = merge_mask.argmax()
        return matches

    def _members(self, link_counts: np.ndarray | pa.Array) -> pa.Table:
        return pa.table(
            {
                "node": self._names,
                "root": self._names[self._roots],
                "links": link_counts,
            }
        )

    def counted(self) -> pa.Table:
        """Return the sets linked in this block, with their component `root` and link count weighted by `copies`."""
        link_counts = np.zeros(len(self._sets), np.int64)
        for candidates in self._candidates:
            matches = self._link(candidates)
            link_counts[matches] += self._copies[candidates.probe]
            link_counts[candidates.probe] += self._copies[matches].sum()
        return self._members(link_counts).filter(link_counts > 0)

    def connected(self) -> pa.Table:
        """Return the sets and cores linked in this block, with their `root`. Skip pairs that are already connected."""
        for candidates in self._candidates:
            batch_size = _FIRST_TRIALS
            while (
                is_disconnected := self._roots[candidates.others]
                != self._roots[candidates.probe]
            ).any():
                candidates = candidates.where(is_disconnected)
                self._link(candidates.where(slice(batch_size)))
                candidates = candidates.where(slice(batch_size, None))
                batch_size = batch_size * _FIRST_TRIALS
        roots = self._roots[self._first_named]
        linked_rows = self._first_named[np.bincount(roots)[roots] > 1]
        return self._members(pa.nulls(len(self._sets), pa.int64())).take(linked_rows)


@dataclass(frozen=True)
class SetSimilarityJoin:
    """A self-join of sets with Jaccard similarity >= `threshold`. Results are valid for the lifetime of `scratch`.

    The input should be a materialised DataFrame with these columns:

    - node: a unique bigint. copies: the weight of a link to this set when counting links.
    - size, tokens: the set's size and its hashed members in ascending order. Members unique to the set may be omitted.
    - keys, n_indexed: two sets are compared if a key of the larger is among the first n_indexed keys of the smaller.
    - anchor: a value that similar sets tend to share. hub: the set's most frequent key. Both only affect performance.

    Pass `prefix_filters` only if each set's keys are a prefix of its tokens; key positions are then also used to prune
    cross-block probes.
    """

    threshold: Fraction
    scratch: Scratch
    prefix_filters: tuple[CandidateFilter, ...] = ()
    block_tokens: int = BLOCK_TOKENS

    def links(self, sets: DataFrame) -> DataFrame:
        """Return each linked `node` with its connected component `label` and its number of `links`.

        Each pair is verified exactly once, in the block of its smaller set.
        """
        return self._labels(self._tasks(_prepare_sets(sets)), _JoinBlock.counted)

    def components(self, sets: DataFrame) -> DataFrame:
        """Return the same nodes and components as `links()`, with null `links`. Dense clusters take linear work."""
        sets = _prepare_sets(sets)
        if (cores := self._cores(sets)) is None:
            return self._labels(self._tasks(sets), _JoinBlock.connected)
        with_cores = sets.drop("core").join(cores.toDF("node", "core"), "node", "left")
        labels = self._labels(
            self._tasks(with_cores.withColumn("anchor", nvl("core", "anchor"))),
            _JoinBlock.connected,
        )
        core_labels = compose_labels(cores, labels.select("node", "label"))
        return labels.join(cores, "node", "anti").unionByName(
            core_labels, allowMissingColumns=True
        )

    def _heavy(self, df: DataFrame, key_col: str, n_blocks: int = 1) -> DataFrame:
        return find_skewed_keys(
            df, key_col, col("weight"), self.block_tokens * n_blocks, self.scratch.keep
        )

    def _cores(self, sets: DataFrame) -> DataFrame | None:
        """Return (node, label) for components larger than a block, found in one pass over the skewed hub keys.

        Each hub's sets are salted across tasks, and a sample is also replicated to a task for a pseudorandomly chosen
        key of the set. Returns None if no hub is skewed.
        """
        skewed_hubs = self._heavy(sets, "hub")
        if skewed_hubs.isEmpty():
            return None
        sampled_key = get(
            "keys", pmod(xxhash64("node", "hub"), F.size("keys")).cast("int")
        )
        skewed_sets = sets.join(skewed_hubs, "hub", "semi")
        routes = skewed_sets.select(
            "*", posexplode(array("hub", sampled_key)).alias("stop", "block")
        )
        routes = routes.where(
            (col("stop") == 0) | (pmod(xxhash64("node"), _SETS_PER_SCOUT) == 0)
        )
        task_cols = {
            "part": pmod(xxhash64("node", "stop"), "parts"),
            "resident": lit(True),
            "probes": lit(True),
        }
        labels = self._labels(
            with_split_counts(routes, self._heavy(routes, "block")).withColumns(
                task_cols
            ),
            _JoinBlock.connected,
        )
        labels = self.scratch.keep(labels.join(sets.select("node", "weight"), "node"))
        return self.scratch.keep(
            labels.join(self._heavy(labels, "label"), "label", "semi").select(
                "node", "label"
            )
        )

    def _visits(self, assigned: DataFrame) -> DataFrame:
        """Pair each node with the other blocks that index one of its keys for a size-compatible set outside its core.

        Both sides of the join are pre-aggregated to one row per key, block and core, so the block size bounds each
        collected list. Probes join to a core before its blocks, so the blocks of one core are never paired.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = assigned.withColumn("held", F.size("tokens")).select(
            "*", posexplode("keys").alias("at", "key")
        )
        max_overlap = col("held") - col("at") if self.prefix_filters else col("held")
        probe = struct("node", "size", max_overlap.cast("long").alias("overlap"))
        probes = postings.groupBy(
            "key", col("block").alias("home"), col("core").alias("own_core")
        )
        probes = probes.agg(collect_list(probe).alias("probes"))
        index = postings.where("at < n_indexed").groupBy("key", "block", "core")
        index = index.agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        non_core_index = index.where("core IS NULL")
        core_index = index.where("core IS NOT NULL")
        core_probes = probes.join(
            core_index.select("key", "core").distinct(), "key"
        ).where("NOT own_core <=> core")
        hits = probes.join(non_core_index, "key").unionByName(
            core_probes.join(core_index, ["key", "core"])
        )

        def is_candidate(probe: Column) -> Column:
            size, min_size = probe["size"], col("smallest")
            length_filter = (min_size <= size) & (
                col("largest") * denominator >= size * numerator
            )
            return length_filter & (
                probe["overlap"] * (numerator + denominator)
                >= (size + min_size) * numerator
            )

        hits = hits.where("block != home").withColumn(
            "fitting", F.filter("probes", is_candidate)["node"]
        )
        routes = hits.groupBy("home", "block").agg(
            flatten(collect_list("fitting")).alias("visitors")
        )
        return routes.select("block", explode(array_distinct("visitors")).alias("node"))

    def _tasks(self, sets: DataFrame) -> DataFrame:
        """Replicate each set to every (block, part) task that needs it.

        Sets with a skewed anchor are salted across several blocks. A block with many incoming probes is split into
        parts, with its indexed sets replicated to each part.
        """
        n_blocks = math.ceil(
            (sets.agg(F.sum("weight")).first()[0] or 1) / self.block_tokens
        )
        block_id = (
            pmod(xxhash64("anchor"), n_blocks) + pmod(xxhash64("node"), "parts")
        ) % n_blocks
        assigned = (
            with_split_counts(sets, self._heavy(sets, "anchor"))
            .withColumn("block", block_id)
            .drop("parts")
        )

        routes = self.scratch.keep(
            self._visits(assigned).join(sets.select("node", "weight"), "node")
        )
        skewed_blocks = self._heavy(routes, "block", _VISITS_PER_RESIDENT)
        salt = pmod(xxhash64("node", "block"), "parts")
        probe_side = (
            with_split_counts(routes.drop("weight"), skewed_blocks)
            .withColumn("part", salt)
            .join(sets, "node")
        )
        probe_side = probe_side.withColumns(
            {"resident": lit(False), "probes": lit(True)}
        )
        build_side = with_split_counts(assigned, skewed_blocks).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        build_side = build_side.withColumns(
            {"resident": lit(True), "probes": col("part") == salt}
        )
        return build_side.unionByName(probe_side)

    def _labels(
        self, tasks: DataFrame, join_fn: Callable[[_JoinBlock], pa.Table]
    ) -> DataFrame:
        """Run the join tasks and merge local components that share a node."""
        threshold = self.threshold
        filters = self.prefix_filters
        materialise = self.scratch.keep

        def join_block(rows: pa.Table) -> pa.Table:
            return join_fn(_JoinBlock(rows, threshold, filters))

        tasks = tasks.select(*_BLOCK_TASK_COLUMNS).groupBy("block", "part")
        members = materialise(
            tasks.applyInArrow(join_block, "node long, root long, links long")
        )
        nodes = materialise(
            members.groupBy("node").agg(
                F.min("root").alias("label"), F.sum("links").alias("links")
            )
        )
        edges = (
            members.join(nodes, "node")
            .where("root != label")
            .selectExpr("root AS a", "label AS b")
        )
        edges = materialise(edges.distinct())
        if edges.isEmpty():
            return nodes
        return compose_labels(nodes, connected_components(edges)).join(
            nodes.drop("label"), "node"
        )


def _prepare_sets(sets: DataFrame) -> DataFrame:
    return sets.withColumns(
        {"weight": F.size("tokens") + _SET_WEIGHT, "core": lit(None).cast("long")}
    )
