"""Mine hard negatives: vectors close to an anchor, but of another label and not too close.

Scores are exact inner products of whole numbers. To multiply several
candidates at once, their components are made positive by a common bias and
put into separate fields of one wide integer. One product per component of the
anchor then adds up the scores of all of them, and each field holds one exact
score. The wide integers stay below 2**53, so a matrix product of doubles
computes them without rounding.

Anchors are sent to the tasks in groups of a fixed size, and every group meets
all vectors where they lie. A task keeps the best few for each anchor, so what
moves is small, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored
from tallyline.sources.storage import run_folder

# Anchors that are broadcast at once.
GROUP_ANCHORS = 32_768
# Vectors and anchors that are multiplied at once: 16 MB of scores.
BLOCK_VECTORS = 4096
BLOCK_ANCHORS = 512
# Components are rounded down to multiples of 1 / PRECISION.
PRECISION = 256
# Larger components could give scores over 64 bits.
LARGEST_COMPONENT = 2.0**20
EXACT_BITS = 53


def whole_components(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows of floor(PRECISION * x); shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * PRECISION)
    return rows


def exact_products(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of all rows of whole numbers, as whole numbers: one row per vector, one column per anchor."""
    width = min(vectors.shape[1], anchors.shape[1])
    vectors, anchors = vectors[:, :width], anchors[:, :width]
    bias = np.abs(vectors).max(initial=0.0)
    longest = np.abs(anchors).sum(axis=1).max(initial=0.0)
    # Scores lie between -bound and bound, and no sum within a field exceeds twice that.
    bound = int(bias * longest) + 1
    field = (2 * bound).bit_length()
    fields = (EXACT_BITS - 1) // field
    if fields < 1:
        return vectors.astype(np.int64) @ anchors.astype(np.int64).T
    n = -len(vectors) % fields
    biased = np.concatenate([vectors + bias, np.zeros((n, width))]).reshape(-1, fields, width)
    units = 2.0 ** (field * np.arange(fields))
    packed = np.einsum("vfw,f->vw", biased, units)
    # What the bias added to each field is taken off again, and the bound put in, so that no field is negative.
    products = (packed @ anchors.T + (bound - bias * anchors.sum(axis=1)) * units.sum()).astype(np.int64)
    unpacked = (products[:, None, :] >> (field * np.arange(fields))[None, :, None]) & ((1 << field) - 1)
    return unpacked.reshape(-1, len(anchors))[: len(vectors)] - bound


class Best:
    """The `size` best (score, id) for each of many slots: higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, size: int):
        self.size, self.floor = size, low.copy()
        self.slots = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        slots, ids, scores = np.append(self.slots, slots), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        first = np.searchsorted(slots, slots)
        place = np.arange(len(slots)) - first
        keep = place < self.size
        self.slots, self.ids, self.scores = slots[keep], ids[order][keep], scores[order][keep]
        # Scores below that of a full slot's last one can't enter any more.
        full = place[keep] == self.size - 1
        self.floor[self.slots[full]] = self.scores[full]


def best_matches(vectors: DataFrame, anchors: pa.Table, slots: dict[str, np.ndarray], same_label: bool, size: int) -> DataFrame:
    """(slot, id, score) of the `size` best vectors for each slot.

    A slot is an anchor (its row in `anchors`) with the lowest and the highest
    score that count. Only vectors of the anchor's label, or only others, are
    taken, never the anchor itself.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), whole_components(anchors["vector"]), slots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, labels, components, slots = shared.value
        best = Best(slots["low"], size)
        by_block = [np.flatnonzero(slots["anchor"] // BLOCK_ANCHORS == b) for b in range(-(-len(anchor_ids) // BLOCK_ANCHORS))]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                rows = batch.slice(start, BLOCK_VECTORS)
                ids, own, whole = rows["id"].to_numpy(), rows["label"].to_numpy(), whole_components(rows["vector"])
                for number, block in enumerate(by_block):
                    first = number * BLOCK_ANCHORS
                    scores = exact_products(whole, components[first : first + BLOCK_ANCHORS])
                    allowed = (own[:, None] == labels[first : first + BLOCK_ANCHORS]) == same_label
                    allowed &= ids[:, None] != anchor_ids[first : first + BLOCK_ANCHORS]
                    # Several slots of one anchor look at the same column of scores, one slot at a time.
                    for turn in np.unique(slots["turn"][block]):
                        some = block[slots["turn"][block] == turn]
                        column = slots["anchor"][some] - first
                        seen = scores[:, column]
                        row, slot = np.nonzero(allowed[:, column] & (seen >= best.floor[some]) & (seen <= slots["high"][some]))
                        if len(row):
                            best.add(some[slot], ids[row], seen[row, slot])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (best.slots, best.ids, best.scores)], ["slot", "id", "score"])

    found = vectors.select("id", "label", "vector").mapInArrow(search, "slot long, id long, score long")
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that can be compared, one per id.

    Left out are rows without an id, a label or a vector, and those with a
    component that is null, not finite or over LARGEST_COMPONENT. Of rows that
    repeat an id, that with the smallest label, then vector, counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    finite: Callable[[Column], Column] = lambda x: F.coalesce(F.abs(x) <= LARGEST_COMPONENT, F.lit(False))
    rows = rows.where("id is not null and label is not null and vector is not null").where(F.forall("vector", finite))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among `vectors`.

    `vectors` has vec_id, label and embedding; `anchor` tells by `id` which
    rows are anchors. An anchor's positives are the vectors of its label with
    the highest scores. For each of them, the negatives are those vectors of
    other labels with the highest scores among scores of `low` to `high`
    percent of the positive's. Equal scores go by id. An anchor without
    positives, or a positive without such negatives, has no rows. Vectors of
    different lengths are compared as if the shorter one ended in zeros.
    """
    vectors = stored(usable_vectors(vectors), "vectors")
    chosen = stored(vectors.where(anchor), "anchors")
    groups = -(-chosen.count() // GROUP_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = run_folder(vectors.sparkSession, "hard-negatives")
    widest = np.iinfo(np.int64)
    for group in range(groups):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        every = np.arange(anchors.num_rows)
        slots = {"anchor": every, "turn": 0 * every, "low": np.full(len(every), widest.min), "high": np.full(len(every), widest.max)}
        # As many rows as there are anchors in a group, times the positives of each.
        near = best_matches(vectors, anchors, slots, True, positives).orderBy("slot", "rank").toArrow()
        score = near["score"].to_numpy()
        limits = {"low": -(-low * score // 100), "high": high * score // 100}
        slots = {"anchor": near["slot"].to_numpy(), "turn": near["rank"].to_numpy()} | limits
        pairs = vectors.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(len(score)), "anchor_id": anchors["id"].take(near["slot"]), "positive_id": near["id"], "positive_score": near["score"]})
        )
        found = best_matches(vectors, anchors, slots, False, negatives).join(pairs, "slot")
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/{group}")
    if not groups:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.sparkSession.read.schema(schema).parquet(*[f"{folder}/{group}" for group in range(groups)])


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, after a seventh of the labels moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, root, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives(vectors, F.col("id") % 100 == 0)
