"""Hashed features of text batches, computed for all texts of an Arrow batch at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes worked on at a time; a longer text is taken in several pieces whose counts are added.
BLOCK_BYTES = 4_000_000

# Separates the texts of a block; no feature reaches from one text into the next.
GAP = b"    "


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Every fifth document by the CRC-32 of its id; no label of these is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: row numbers, where each row starts, and the bytes."""
    rows: list[int] = []
    parts: list[bytes] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text), 1), BLOCK_BYTES):
            piece = text[at : at + BLOCK_BYTES]
            if size and size + len(piece) > BLOCK_BYTES:
                yield _joined(rows, parts)
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(GAP + piece)
            size += len(piece) + len(GAP)
    if rows:
        yield _joined(rows, parts)


def _joined(rows: list[int], parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return np.array(rows), starts, np.frombuffer(b"".join(parts) + GAP, dtype=np.uint8)


def character_ngrams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """For each place but the last ``GAP``, the hash of the ``size`` bytes from there, below ``2**bits``."""
    n = len(data) - len(GAP)
    codes = np.full(n, size, dtype=np.uint32)
    for i in range(size):
        codes *= np.uint32(0x01000193)
        codes ^= data[i : i + n]
    codes *= np.uint32(0x9E3779B1)
    codes >>= np.uint32(32 - bits)
    return codes


def histograms(texts: list[bytes], features, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the features it has and how often each occurs.

    ``features(data, starts)`` yields arrays of hashes with the place of each.
    """
    found: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
    for rows, starts, data in blocks(texts):
        for places, codes in features(data, starts):
            cuts = np.searchsorted(places, starts[1:])
            for row, own in zip(rows, np.split(codes, cuts), strict=True):
                found[row] = np.concatenate([found[row], own])
    for codes in found:
        yield np.unique(codes, return_counts=True)


def weighted_sums(texts: list[bytes], features, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the summed rows of ``weights`` (features by columns) of its features, and their number."""
    sums, counts = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    columns = [np.ascontiguousarray(weights[:, k], dtype=np.float32) for k in range(weights.shape[1])]
    for rows, starts, data in blocks(texts):
        for places, codes in features(data, starts):
            cuts = np.searchsorted(places, starts)
            number = np.diff(np.append(cuts, len(codes)))
            some = number > 0
            np.add.at(counts, rows, number)
            if some.any():
                for k, column in enumerate(columns):
                    np.add.at(sums[:, k], rows[some], np.add.reduceat(column[codes], cuts[some], dtype=np.float64))
    return sums, counts


def labelled_sample(labelled: DataFrame, label: str, per_label: int, fold) -> pd.DataFrame:
    """Histograms of about ``per_label`` rows of each label, on the driver, in a fixed order.

    ``labelled`` has ``doc_id``, ``text`` and the label.  Rows are chosen by a hash of their id, each
    label at the rate that gives its number; ``fold(texts)`` yields the histogram of each text.  The
    texts stay in the tasks.
    """
    labelled = labelled.filter(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame({"label": [], "ids": [], "counts": []})
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen |= (F.col(label) == F.lit(value)) & (place < int(1_000_000 * min(1.0, per_label / n)) + 1)

    def fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(fold([t.encode() for t in batch["text"]]))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"],
                "ids": [ids.astype(np.int32).tobytes() for ids, _ in found],
                "counts": [counts.astype(np.int32).tobytes() for _, counts in found],
            })

    rows = (
        labelled.filter(chosen).select("doc_id", F.col(label).cast("string").alias("label"), "text")
        .mapInPandas(fold_batches, "doc_id long, label string, ids binary, counts binary")
        .limit(2 * per_label * len(counts)).toPandas()
    )
    rows["ids"] = [np.frombuffer(x, np.int32) for x in rows["ids"]]
    rows["counts"] = [np.frombuffer(x, np.int32) for x in rows["counts"]]
    return rows.sort_values(["doc_id", "label"], kind="stable").reset_index(drop=True)
