"""Packing documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.byte_bpe import SPLIT_PATTERN, load_ranks
from roadlake.llm.common import stored, text_or_empty, tokenizer_file
from roadlake.sources.tables import read_table

SEQUENCE_LENGTH = 2048
#: Ends every document.
SEPARATOR_ID = 0
#: Pieces packed together in one task, on average.
PIECES_PER_GROUP = 100_000


def token_pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Pieces of at most SEQUENCE_LENGTH ids: doc_id, piece, start, length, ids_crc32 and a number that spreads them.

    Only the first piece of a document may be shorter than a sequence when
    there are more. A null or empty text is its separator alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "spread"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(ranks_file), special_tokens={})
        row = 0
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = np.append(encoder.encode_to_numpy(text), SEPARATOR_ID).astype("<u4")
                row += 1
                cuts = [0, *range((len(ids) - 1) % SEQUENCE_LENGTH + 1, len(ids) + 1, SEQUENCE_LENGTH)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    crc = zlib.crc32(ids[start:end].tobytes())
                    out.append((doc_id, piece, start, end - start, crc, zlib.crc32(b"%d %d" % (row, piece), crc)))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out, strict=True)], names)

    return text_or_empty(docs).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, placed in the order given.

    Each goes into the open bin where the sum, over all gaps, of the squared
    number of bins with that gap becomes smallest. Full bins don't count. A new
    bin is opened only when the piece fits in none.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    bins, used = np.empty(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        # By the gap that is left: one bin more with that gap, one less with the gap before.
        change = 2 * (count[:capacity - size + 1] - count[size:]) + 2
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if count[left + size]:
            place = open_bins[left + size].pop()
            count[left + size] -= 1
        else:
            place, used, left = used, used + 1, capacity - size
        bins[k] = place
        if left:
            open_bins[left].append(place)
            count[left] += 1
    return bins


def _pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "spread", "doc_id", "piece"], ascending=[False, True, True, True])
    bins = sum_of_squares(pieces["length"].to_numpy(), SEQUENCE_LENGTH)
    pieces["sequence_id"] = pieces["pack"].to_numpy() * 2 ** 32 + bins
    pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    return pieces[PACKED.replace(" long", "").split(", ")]


PACKED = "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there, without gaps.

    Texts are tokenised once; only the pieces' lengths are shuffled. Pieces are
    dealt at random into groups of about PIECES_PER_GROUP, whose number grows
    with the corpus, and each group is packed in one task, longest pieces first.
    """
    pieces = stored(token_pieces(docs, ranks_file), "token-pieces")
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("spread"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(_pack_group, PACKED).withColumn("piece", F.col("piece").cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
