"""Sort rows of two-level keys over the cluster and compare each row with its neighbours.

Spark samples the keys and range-partitions the rows by them.  Each bucket then sorts its
rows by multikey quicksort: by the leading key first, and by the next one only inside runs
of equal leading keys.  Rows at the edges of buckets are compared with those of the next
bucket afterwards, so a key that fills many buckets is no special case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.worker import tidy

KEYS = ["core", "full", "row", "start"]
SCHEMA = "core long, full long, row long, start long, count long, twin boolean, kin boolean, edge boolean"


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Row order by several keys; a key is looked at only where all before it are equal."""
    order = np.argsort(keys[0])
    for depth in range(1, len(keys)):
        same = np.ones(max(0, len(order) - 1), bool)
        for key in keys[:depth]:
            same &= key[order[1:]] == key[order[:-1]]
        tied = np.zeros(len(order), bool)
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            break
        run = np.cumsum(np.r_[True, ~same])[places]
        order[places] = order[places][np.lexsort((keys[depth][order[places]], run))]
    return order


def compare(core: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: has a neighbour both keys, and has one the same core but another full key."""
    same = core[1:] == core[:-1]
    equal = same & (full[1:] == full[:-1])
    other = same & ~equal
    twin, kin = np.zeros((2, len(core)), bool)
    for flags, pairs in ((twin, equal), (kin, other)):
        flags[1:] |= pairs
        flags[:-1] |= pairs
    return twin, kin


def _compare_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    columns = {name: table[name].to_numpy() for name in (*KEYS, "count")}
    order = multikey_order([columns[name] for name in KEYS])
    columns = {name: values[order] for name, values in columns.items()}
    twin, kin = compare(columns["core"], columns["full"])
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    kept = twin | kin | edge
    yield pa.RecordBatch.from_pydict({name: values[kept] for name, values in (columns | {"twin": twin, "kin": kin, "edge": edge}).items()})


def with_neighbours(rows: DataFrame) -> DataFrame:
    """Rows that share their ``core`` key with another row.

    ``rows`` has the long columns core, full, row, start and count.  ``twin``: another row has
    the same core and full key.  ``kin``: a neighbour in sort order has the same core and
    another full key; of each set of twins that has such kin, one or two rows say so.
    """
    dealt = rows.repartitionByRange(*KEYS).mapInArrow(tidy(_compare_bucket), SCHEMA)
    found = stored(dealt, "sorted")
    # Two rows at most for each bucket; neighbours across buckets stand side by side in their order.
    edges = found.where("edge").toPandas().sort_values(KEYS, ignore_index=True)
    twin, kin = compare(edges["core"].to_numpy(), edges["full"].to_numpy())
    edges["twin"] |= twin
    edges["kin"] |= kin
    inner = found.where(~F.col("edge"))
    both = inner.unionByName(rows.sparkSession.createDataFrame(edges, SCHEMA)) if len(edges) else inner
    return both.where("twin or kin").drop("edge")
