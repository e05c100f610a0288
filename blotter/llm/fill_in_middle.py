"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut into units (a word with the white space before it), two unit
ends chosen by a hash of the document's id part it into prefix, middle and
suffix, and the parts are written in another order with a marker before each:
``<P>``, ``<M>`` and ``<S>``. Chunks of units travel as rows keyed by document
and place in the output; one shuffle and a sort within partitions bring them
to one task in order, which reads them as a stream. Checksums are taken piece
by piece, so a very long text needs no more memory there than a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.sources.tables import read_table

PREFIX, MIDDLE, SUFFIX = MARKERS = (b"<P>", b"<M>", b"<S>")
CHUNK = 4096  # units in one piece
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LAYOUT = "row long, doc_id string, n long, form string, prefix_chars long, middle_chars long"
PIECES_SCHEMA = f"{_LAYOUT}, at long, piece binary"


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 bytes end; white space at the end is a unit of its own."""
    inside = ~_SPACE[data]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return ends if not len(data) or inside[-1] else np.append(ends, len(data))


def layout(text: bytes, n: int, doc_id: str | None, seed: int, rate: int, suffix_first: int) -> tuple[str, int, int]:
    """The form of a text of ``n`` units, and the units after which its prefix and its middle end.

    ``plain`` texts stay as they are: empty ones, those that hold a marker, and
    all but ``rate`` percent of the others. Of the rest, ``suffix_first``
    percent begin with the suffix (``spm``), the others with the prefix (``psm``).
    """
    digest = sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    one, two, moved, order = (int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))
    first, last = sorted((one % (n + 1), two % (n + 1)))
    if not text or moved % 100 >= rate or any(m in text for m in MARKERS):
        return "plain", first, last
    return ("spm" if order % 100 < suffix_first else "psm"), first, last


def _frames(rows: Iterable[tuple], schema: str, size: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Rows as data frames; each is handed on once its last columns' bytes reach ``size``."""
    names, held, total = [x.split()[0] for x in schema.split(", ")], [], 0
    for row in rows:
        held.append(row)
        total += 100 + len(row[-1])
        if total >= size:
            yield pd.DataFrame(held, columns=names)
            held, total = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def output_pieces(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The transformed text of each row of ``docs`` as pieces, numbered by ``at``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    texts count as empty, a null id as no text after the seed. Repeated rows
    are told apart by ``row``, so each is transformed on its own. Positions are
    in code points.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(chain.from_iterable(pieces(*x) for b in batches for x in b.itertuples(index=False)), PIECES_SCHEMA)

    def pieces(row: int, doc_id: str | None, text: bytes) -> Iterator[tuple]:
        data = np.frombuffer(text, np.uint8)
        ends = unit_ends(data)
        n = len(ends)
        form, first, last = layout(text, n, doc_id, seed, rate, suffix_first)
        at = np.concatenate([[0], ends])
        parts = {
            "plain": [(b"", 0, n)],
            "psm": [(PREFIX, 0, first), (SUFFIX, last, n), (MIDDLE, first, last)],
            "spm": [(SUFFIX, last, n), (PREFIX, 0, first), (MIDDLE, first, last)],
        }[form]
        begins = (data & 0xC0) != 0x80  # bytes that begin a code point
        prefix, middle = int(begins[: at[first]].sum()), int(begins[at[first] : at[last]].sum())
        place = 0
        for marker, begin, end in parts:
            for k in range(begin, max(end, begin + 1), CHUNK):
                piece = text[at[k] : at[min(k + CHUNK, end)]]
                yield row, doc_id, n, form, prefix, middle, place, marker + piece if k == begin else piece
                place += 1

    rows = in_small_batches(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return rows.mapInPandas(cut, PIECES_SCHEMA)


def _by_row(read: Callable[[Iterator], Iterator[tuple]], schema: str) -> Callable:
    """A function for ``mapInPandas`` that hands each row's sorted pieces to ``read`` as a stream."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = chain.from_iterable(b.itertuples(index=False) for b in batches)
        return _frames(chain.from_iterable(read(own) for _, own in groupby(pieces, lambda p: p.row)), schema)

    return run


def training_texts(pieces: DataFrame) -> DataFrame:
    """The transformed texts, with ``doc_id``, ``n`` units and ``form``."""
    schema = "doc_id string, n long, form string, text binary"

    def join(own: Iterator) -> Iterator[tuple]:
        first = next(own)
        yield first.doc_id, first.n, first.form, b"".join(p.piece for p in chain([first], own))

    texts = pieces.repartition("row").sortWithinPartitions("row", "at").mapInPandas(_by_row(join, schema), schema)
    return texts.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.decode("text", "UTF-8")})


def digests(pieces: DataFrame) -> DataFrame:
    """Checksums of each transformed text and of the text restored from it.

    The first pass reads a text's pieces in output order. It knows only the
    form and the markers that it meets, and gives each piece its place in the
    restored text. A second sort, within the same partitions, brings them into
    that order; no second shuffle is needed.
    """
    restored = f"{_LAYOUT}, part int, at long, piece binary"
    result = f"{_LAYOUT}, output_sha256 string, restored_sha256 string"

    def read_output(own: Iterator) -> Iterator[tuple]:
        digest, part = sha256(), 0
        for p in own:
            digest.update(p.piece)
            text = p.piece
            if p.form != "plain" and text[:3] in MARKERS:
                part, text = MARKERS.index(text[:3]), text[3:]
            yield *p[:6], part, p.at, text
        yield *p[:6], len(MARKERS), 0, digest.digest()

    def restore(own: Iterator) -> Iterator[tuple]:
        digest = sha256()
        for p in own:
            if p.part < len(MARKERS):
                digest.update(p.piece)
        yield *p[:6], p.piece.hex(), digest.hexdigest()

    in_output_order = pieces.repartition("row").sortWithinPartitions("row", "at")
    parts = in_output_order.mapInPandas(_by_row(read_output, restored), restored)
    return parts.sortWithinPartitions("row", "part", "at").mapInPandas(_by_row(restore, result), result)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and checksums of every document's fill-in-the-middle text."""
    found = digests(output_pieces(read_table(spark, data_dir, "documents")))
    moved = F.col("form") != "plain"
    return found.select(
        F.col("doc_id").cast("long"), "n", "form",
        F.when(moved, F.col("prefix_chars")).alias("prefix_chars"), F.when(moved, F.col("middle_chars")).alias("middle_chars"),
        "output_sha256", "restored_sha256",
    )
