"""Resolve chains of linked rows to their terminal values."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Number of pointer jumps per pass. Each pass materializes one table.
HOPS_PER_PASS = 3
# Maximum number of Arrow batches a task processes at once, which bounds its memory usage.
MAX_BUFFERED_BATCHES = 200


def resolve_chains(df: DataFrame, key: str, node: str, link: str) -> DataFrame:
    """Replace each `link` with the terminal value of its chain.

    Within a `key`, a positive `link` references another row's `node`; any other value is terminal.
    Chains must not merge or contain cycles. Pointer jumping keeps the number of passes logarithmic
    in the length of the longest chain.
    """
    is_unresolved = F.col(link) > 0
    current = materialize(_compress_paths_locally(df, key, node, link))
    resolved_dfs = [current.where(~is_unresolved)]
    while not (pending := current.where(is_unresolved)).isEmpty():
        all_rows = reduce(DataFrame.unionByName, resolved_dfs, pending)
        next_links = all_rows.select(
            key, F.col(node).alias(link), F.col(link).alias("_onward")
        )
        for _ in range(HOPS_PER_PASS):
            joined = pending.join(next_links, [key, link], "left")
            pending = joined.withColumn(link, F.coalesce("_onward", link)).drop(
                "_onward"
            )
        current = materialize(pending)
        resolved_dfs.append(current.where(~is_unresolved))
    return reduce(DataFrame.unionByName, resolved_dfs)


def _compress_paths_locally(df: DataFrame, key: str, node: str, link: str) -> DataFrame:
    """Compress paths within each buffered chunk of a range partition, without a join."""

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
            chunk = pd.concat(buffered, ignore_index=True)
            links = chunk[link].to_numpy(copy=True)
            nodes = pd.MultiIndex.from_frame(chunk[[key, node]])
            targets = nodes.get_indexer(pd.MultiIndex.from_frame(chunk[[key, link]]))
            while (is_local := targets >= 0).any():
                links[is_local], targets[is_local] = (
                    links[targets[is_local]],
                    targets[targets[is_local]],
                )
            yield chunk.assign(**{link: links})

    ordered = df.repartitionByRange(key, node).sortWithinPartitions(key, node)
    return ordered.mapInPandas(compress_paths, df.schema)
