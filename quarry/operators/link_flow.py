"""Amounts that flow along the links of a graph, round by round.

Vertices lie in blocks of at most 65,536.  A round is one join of every block's
links with what has arrived there: the block takes in the sums, works out what
its vertices pass on, and sends each other block one row with the amounts for
it.  So a round shuffles one number per block and target instead of a row per
link, and a task's memory is bounded by a block and its links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
_LINKS = "block bigint, degrees binary, sources binary, starts binary, targets binary"
_FLOW = "block bigint, places binary, sums binary, state binary, change double"

#: From a block's state (some rows of one number per vertex) and what has arrived
#: at each vertex to the new state, what each vertex divides among its links, and
#: a measure of the change.
Reaction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]]


def _in_block(nodes: pa.ChunkedArray) -> np.ndarray:
    return nodes.to_numpy() & ((1 << BLOCK_BITS) - 1)


def _pack_links(rows: pa.Table) -> pa.Table:
    """One row for a block: its vertices' numbers of links, and the links sorted by target."""
    degrees = np.zeros(_in_block(rows["node"]).max() + 1, np.int64)
    linking = rows.filter(pc.is_valid(rows["to"]))
    places, counts = _in_block(linking["node"]), pc.list_value_length(linking["to"]).to_numpy()
    degrees[places] = counts
    to = pc.list_flatten(linking["to"]).to_numpy()
    order = np.argsort(to, kind="stable")
    sources = np.repeat(places, counts)[order].astype(np.uint16)
    targets, starts = np.unique(to[order], return_index=True)
    packed = {name: [x.tobytes()] for name, x in (("degrees", degrees), ("sources", sources), ("starts", starts), ("targets", targets))}
    return pa.table({"block": [rows["block"][0].as_py()], **packed})


def _pack_amounts(rows: pa.Table) -> pa.Table:
    places, sums = _in_block(rows["node"]).astype(np.uint16), rows["amount"].to_numpy()
    return _flow_rows([rows["block"][0].as_py()], [places.tobytes()], [sums.tobytes()], [None], [None])


def _flow_rows(*columns: list) -> pa.Table:
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64())
    names = ("block", "places", "sums", "state", "change")
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds)})


class LinkFlow:
    """The links of a graph, kept ready for rounds."""

    def __init__(self, numbers: DataFrame, lists: DataFrame):
        """``numbers`` holds every vertex's ``node``, ``lists`` the links as ``node, to``."""
        every = numbers.select("node", F.lit(None).cast("array<bigint>").alias("to")).unionByName(lists.select("node", "to"))
        partitions = int(numbers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        packed = self._by_block(every).applyInArrow(_pack_links, _LINKS)
        self.links = packed.repartition(partitions, "block").persist(StorageLevel.MEMORY_AND_DISK)

    @staticmethod
    def _by_block(df: DataFrame):
        return df.withColumn("block", F.shiftright("node", BLOCK_BITS)).groupBy("block")

    def start(self, amounts: DataFrame) -> DataFrame:
        """The flow in which ``amount`` is about to arrive at each ``node``, once per node."""
        return self._by_block(amounts.select("node", "amount")).applyInArrow(_pack_amounts, _FLOW)

    def rounds(self, flow: DataFrame, react: Reaction, count: int) -> DataFrame:
        """The flow after ``count`` more rounds."""

        def turn(links: pa.Table, arrived: pa.Table) -> pa.Table:
            [row] = links.to_pylist()
            degrees, starts, targets = (np.frombuffer(row[name], np.int64) for name in ("degrees", "starts", "targets"))
            incoming, state = np.zeros(len(degrees)), np.zeros((1, len(degrees)))
            for places, sums, kept in zip(*(arrived[name].to_pylist() for name in ("places", "sums", "state"))):
                if kept is None:
                    incoming[np.frombuffer(places, np.uint16)] += np.frombuffer(sums)
                else:
                    state = np.frombuffer(kept).reshape(-1, len(degrees))
            state, passed_on, change = react(state, incoming)
            out = [(row["block"], None, None, state.tobytes(), change)]
            if len(targets) and passed_on.any():
                shares = passed_on / np.maximum(degrees, 1)
                sums = np.add.reduceat(shares[np.frombuffer(row["sources"], np.uint16)], starts)
                sent = sums != 0
                sums, targets = sums[sent], targets[sent]
                blocks, cuts = np.unique(targets >> BLOCK_BITS, return_index=True)
                places = (targets & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
                for block, a, b in zip(blocks.tolist(), cuts, [*cuts[1:], len(sums)]):
                    out.append((block, places[a:b].tobytes(), sums[a:b].tobytes(), None, None))
            return _flow_rows(*map(list, zip(*out)))

        for _ in range(count):
            flow = self.links.groupBy("block").cogroup(flow.groupBy("block")).applyInArrow(turn, _FLOW)
        return flow

    @staticmethod
    def change(flow: DataFrame) -> float:
        """The largest change that a block reported in the last round."""
        return flow.agg(F.max("change")).first()[0]

    @staticmethod
    def amounts(flow: DataFrame, rows: int = 1) -> DataFrame:
        """``node, amount``: the numbers of each vertex's state, of which there are ``rows``, added up."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    amounts = np.frombuffer(row["state"]).reshape(rows, -1).sum(axis=0)
                    nodes = (row["block"] << BLOCK_BITS) + np.arange(len(amounts))
                    yield pa.record_batch({"node": nodes, "amount": amounts})

        return flow.where("state is not null").select("block", "state").mapInArrow(unpack, "node bigint, amount double")

    def release(self) -> None:
        self.links.unpersist()
