"""An exact Jaccard self-join over word shingles, using a token-group matrix.

The method follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021.

1. Collapse documents with identical shingle sets into a single set.
2. Prune sets that have too many private tokens (tokens found in no other set) to match any group.
3. Pick one proxy to represent each class of equivalent sets ("twins"): sets of equal size that
   differ only in private tokens, such as one page with different timestamps. They all have the
   same overlap with any other set.
4. Sort the proxies by their smallest shared tokens and split them into bounded groups of similar
   sets. Each group stores its token union; the (token, group) pairs form the sparse matrix.
5. Compute token frequencies from the matrix, and use a set's rarest tokens to find the groups that
   it may overlap enough. Common phrases therefore generate no candidate pairs.
6. Use a set's overlap with a group's token union as an upper bound. Verify only qualifying groups.

Links are counted and summarized in the task that finds them, so no stage emits all pairs of a
component. Exact duplicates and equivalent sets take linear time, however many there are. Any other
component costs one matrix product per candidate pair of its groups, since every link is counted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    getbit,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from cardsentry.llm.corpus import annotate, filter_by_keys
from cardsentry.llm.shingles import MIN_TOKENS, Shingler
from cardsentry.llm.token_groups import (
    GROUP_COLUMNS,
    GROUP_SCHEMA,
    TokenGroup,
    summarize_links,
)
from cardsentry.operators.graphs import connected_components
from cardsentry.operators.joins import lookup
from cardsentry.session import materialize

_LINK_SUMMARY_TYPE = pa.struct(
    {"proxy": pa.string(), "leader": pa.string(), "links": pa.int64()}
)
_SORTING_TOKENS = 4
# Step 2 samples a fraction of tokens equal to this factor times (1 - threshold). A higher value
# prunes a few more sets at the cost of a larger shuffle; the result is the same for any value.
_EXAMINED_PER_MISS = 1.6
_TOKENS_PER_BATCH = 1 << 18


def _row_key() -> Column:
    """Return a hash key that distinguishes rows even if their ids are null or duplicated."""
    return xxhash64("doc_id", "text")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    See `Shingler` for how sets are built. Null texts and texts without words never link, even to
    each other. Groups are capped at `group_sets` members or `group_tokens` tokens to bound task
    memory.
    """

    width: int = 5
    threshold: float = 0.8
    group_sets: int = 256
    group_tokens: int = 1 << 17

    def __post_init__(self):
        if self.width < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _shingler(self) -> Shingler:
        return Shingler(self.width)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

        `component_id` is the smallest non-null id in the connected component, including the row's
        own. `n_links` counts the other rows linked directly, including duplicates of the row.
        """
        return self._classify(docs).select(
            "doc_id", "n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, plus all rows without words."""
        linked_rows = materialize(
            self._classify(docs).where("n_links > 0").select("key", "first_key")
        )
        is_first = col("key") == col("first_key")
        duplicate_keys = (
            linked_rows.where(is_first)
            .groupBy("key")
            .count()
            .where("count > 1")
            .select("key")
        )
        keys_to_drop = linked_rows.where(~is_first).select("key").union(duplicate_keys)
        unique_docs = filter_by_keys(docs, _row_key(), keys_to_drop, keep=False)
        if duplicate_keys.isEmpty():
            return unique_docs
        duplicate_docs = filter_by_keys(docs, _row_key(), duplicate_keys)
        return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Return the `components` columns plus each row's `key` and its component's `first_key`."""
        docs = docs.select("doc_id", "text")
        signatures = materialize(
            self._shingler.describe(docs).withColumn("key", _row_key()).drop("text")
        )
        first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key"))
        sets = signatures.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "parity"
        )
        sets = materialize(
            sets.agg(first_row.alias("first"), count("*").alias("copies"))
        )

        proxied_sets = self._twins(self._linkable(docs, sets))
        groups = self._groups(proxied_sets)
        linked_sets = self._families(
            proxied_sets, materialize(self._open(groups, self._neighbours(groups)))
        )

        set_components = sets.join(linked_sets, "digest", "left").selectExpr(
            "digest",
            "coalesce(head, first) AS head",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        return lookup(
            signatures, set_components.where("n_links > 0"), "digest", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(head.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "key",
            "head.key AS first_key",
        )

    def _reaches(self, overlap: str, size: str) -> Column:
        """Build the predicate `overlap >= threshold * size` from two SQL expressions."""
        return (
            expr(overlap) * self._ratio.denominator
            >= expr(size) * self._ratio.numerator
        )

    def _linkable(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune sets that cannot match any other, and add `text` and the smallest tokens (`least`).

        Texts are passed downstream instead of full token sets because they are smaller.
        """

        def get_min_tokens(texts: pa.StringArray) -> list:
            return [[tokens[:MIN_TOKENS] for tokens in self._shingler.sets(texts)]]

        sample_fraction = _EXAMINED_PER_MISS * (1 - self.threshold)
        private_counts = self._shingler.with_private_tokens(sets, docs, sample_fraction)
        candidates = private_counts.where(
            self._reaches("n_shingles - private", "n_shingles")
        )
        candidates = materialize(candidates.select("first.key", *sets.columns))
        texts = filter_by_keys(docs, _row_key(), candidates.select("key"))
        texts = annotate(texts, get_min_tokens, "least array<bigint>")
        texts = texts.select(_row_key().alias("key"), "text", "least").distinct()
        return materialize(texts.join(candidates, "key").drop("key"))

    def _twins(self, candidates: DataFrame) -> DataFrame:
        """Check all tokens of the candidate sets and assign equivalent sets the same `proxy` key."""
        private_counts = self._shingler.with_private_tokens(candidates, candidates)
        proxy = concat_ws("/", "n_shingles", "private", expr("parity ^ private_parity"))
        # Exclude private tokens from the sort key, as they would separate a set from similar ones.
        shared_tokens = F.filter("least", lambda _, i: getbit("private_places", i) == 0)
        columns = {"proxy": proxy, "least": F.slice(shared_tokens, 1, _SORTING_TOKENS)}
        eligible_sets = private_counts.where(
            self._reaches("n_shingles - private", "n_shingles")
        )
        return materialize(eligible_sets.withColumns(columns))

    def _groups(self, proxied_sets: DataFrame) -> DataFrame:
        """Partition the proxies into token groups and materialize them."""
        proxies = proxied_sets.groupBy("proxy").agg(
            F.min(struct("least", "text")).alias("one"), F.sum("copies").alias("copies")
        )
        sorted_proxies = (
            proxies.select("proxy", "copies", "one.*")
            .repartitionByRange("least", "proxy")
            .sortWithinPartitions("least", "proxy")
            .select(get("least", 0), "proxy", "copies", "text")
        )
        groups = sorted_proxies.mapInArrow(self._gather, GROUP_SCHEMA)
        return materialize(groups.withColumn("group", monotonically_increasing_id()))

    def _gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert sorted sets to serialized groups, in batches with a bounded token count."""
        rows, num_tokens = [], 0
        for members in self._runs(batches):
            group = TokenGroup.of(members)
            rows.append(group.to_row())
            if (num_tokens := num_tokens + group.sizes.sum()) >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, num_tokens = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Split sorted sets into groups wherever the smallest token changes or a group is full."""
        members, num_tokens, group_min_token = [], 0, None
        for batch in batches:
            sets = self._shingler.sets(batch["text"])
            metadata = zip(*(column.to_pylist() for column in batch.columns[:3]))
            for (min_token, proxy, copies), tokens in zip(metadata, sets):
                is_full = (
                    len(members) == self.group_sets
                    or num_tokens + len(tokens) > self.group_tokens
                )
                if members and (is_full or min_token != group_min_token):
                    yield members
                    members, num_tokens = [], 0
                members.append((proxy, copies, tokens))
                num_tokens = num_tokens + len(tokens)
                group_min_token = min_token
        if members:
            yield members

    def _neighbours(self, groups: DataFrame) -> DataFrame:
        """Return candidate group pairs that may contain similar sets; `guest` is the smaller one."""
        matrix = groups.select("group", explode("tokens").alias("token"))
        token_freqs = (
            matrix.groupBy("token").agg(count("*").alias("spread")).where("spread > 1")
        )
        shared_tokens = lookup(matrix, token_freqs, "token").groupBy("group")
        shared_tokens = shared_tokens.agg(
            collect_list(struct("token", "spread")).alias("shared")
        )

        def select_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [np.empty((0, 5), np.int64)]
                for group_id, row, tokens, counts in zip(*batch.columns):
                    group = TokenGroup.from_row(row)
                    tokens = tokens.values.to_numpy()
                    counts = counts.values.to_numpy()
                    probes = group.probes(tokens, counts, self._ratio)
                    results.append(
                        np.insert(
                            probes, [0, 0], [len(group.tokens), group_id.as_py()], 1
                        )
                    )
                names = ["weight", "group", "token", "least", "greatest"]
                yield pa.record_batch(list(np.concatenate(results).T), names)

        schema = (
            "weight bigint, group bigint, token bigint, least bigint, greatest bigint"
        )
        probe_inputs = groups.join(shared_tokens, "group").select(
            "group", struct(*GROUP_COLUMNS), "shared.token", "shared.spread"
        )
        left_probes = materialize(probe_inputs.mapInArrow(select_probes, schema))
        right_probes = left_probes.toDF(
            "host_weight", "host", "token", "host_least", "host_greatest"
        )
        join_condition = (
            expr("weight < host_weight OR weight = host_weight AND group < host")
            & self._reaches("greatest", "host_least")
            & self._reaches("host_greatest", "least")
        )
        pairs = lookup(left_probes, right_probes, "token", condition=join_condition)
        return pairs.selectExpr("group AS guest", "host").distinct()

    def _open(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Run `summarize_links` within each group and between the candidate `pairs`."""

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                summaries = []
                for rows in zip(*batch.columns):
                    sides = [TokenGroup.from_row(row) for row in rows]
                    summaries += summarize_links(sides[0], sides[-1], self._ratio)
                yield pa.RecordBatch.from_struct_array(
                    pa.array(summaries, _LINK_SUMMARY_TYPE)
                )

        group_members = groups.select("group", struct(*GROUP_COLUMNS).alias("members"))
        for side in ("guest", "host"):
            pairs = lookup(pairs, group_members.toDF(side, f"{side}_members"), side)
        schema = "proxy string, leader string, links bigint"
        intra_group = group_members.where(F.size("members.sizes") > 1).select("members")
        inter_group = pairs.select("guest_members", "host_members")
        links = intra_group.mapInArrow(summarize_partition, schema).union(
            inter_group.mapInArrow(summarize_partition, schema)
        )
        return links.groupBy("proxy", "leader").agg(F.sum("links").alias("links"))

    def _families(self, proxied_sets: DataFrame, links: DataFrame) -> DataFrame:
        """Return each linked set's link count (`links`) and its component's first row (`head`)."""
        edges = links.where("proxy <> leader").selectExpr(
            "proxy AS src", "leader AS dst"
        )
        components = connected_components(edges).toDF("proxy", "component")
        proxy_attributes = proxied_sets.select("proxy", "first", "copies")
        for df in (components, links.drop("leader")):
            proxy_attributes = proxy_attributes.unionByName(
                df, allowMissingColumns=True
            )
        proxies = materialize(
            proxy_attributes.groupBy("proxy").agg(
                coalesce(F.min("component"), "proxy").alias("component"),
                F.min("first").alias("head"),
                F.sum("copies").alias("stands_for"),
                coalesce(F.sum("links"), lit(0)).alias("links"),
            )
        )
        representatives = proxies.groupBy("component").agg(F.min("head").alias("head"))
        sets = lookup(
            proxied_sets,
            lookup(proxies.drop("head"), representatives, "component"),
            "proxy",
        )

        matches_within_proxy = self._reaches(
            "n_shingles - private", "n_shingles + private"
        )
        intra_proxy_links = when(
            matches_within_proxy, col("stands_for") - col("copies")
        ).otherwise(0)
        link_counts = sets.select(
            "digest", "head", (col("links") + intra_proxy_links).alias("links")
        )
        return link_counts.where("links > 0")
