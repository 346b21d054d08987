"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut twice between units: whole words of A-Z, or single other characters.  The cuts are
ranks of units, while texts are sliced by code points.  An indexable skip list translates: its links
carry the units and the code points that they pass, so a descent that adds up both reaches a rank
exactly after a few links of each lane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import chunks, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FAN = 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class UnitLanes:
    """A skip list over a text's units.

    The lowest lane links every unit to the next.  Each express lane above has a link for every
    FAN links of the lane below, as wide as these together in units and in code points.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN:
            heads = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(width, heads) for width in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        link = units = points = 0
        for of_units, of_points in reversed(self.lanes):
            link *= FAN
            while link < len(of_units) and units + of_units[link] <= rank:
                units += int(of_units[link])
                points += int(of_points[link])
                link += 1
        return points


def unit_widths(column: pa.Array):
    """The code points of each unit, as one array for each text."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        part, ends = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        letter = _LETTER[part]
        point = (part & 0xC0) != 0x80  # the first byte of a code point
        starts = point.copy()
        starts[1:] &= ~(letter[1:] & letter[:-1])
        starts[ends[:-1][ends[:-1] < len(part)]] = True
        places = np.append(np.flatnonzero(starts), len(part))
        widths = np.diff(np.append(np.cumsum(point) - 1, point.sum())[places])
        bounds = np.searchsorted(places[:-1], ends)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield widths[lo:hi]


@dataclass(frozen=True)
class Rates:
    """Of 100 documents, how many are rearranged, and how many of those have the suffix first."""

    rearranged: int = 90
    suffix_first: int = 20


def rearrange(text: str, widths: np.ndarray, draws: tuple[int, int, int, int], rates: Rates) -> tuple[str, int | None, int | None, str]:
    """(form, code points of the prefix, of the middle, output); the first two draws cut, the others choose the form."""
    if not text or draws[2] % 100 >= rates.rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return PLAIN, None, None, text
    lanes, n = UnitLanes(widths), len(widths)
    start, end = (lanes.code_points_before(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < rates.suffix_first:
        return SUFFIX_FIRST, start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return PREFIX_FIRST, start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, rates: Rates = Rates()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of each row of ``docs`` (doc_id, text).

    ``n`` counts units.  Draws come from the SHA-256 of seed and doc_id, so a row is cut alike
    wherever it runs; a null id draws as an empty one.  Texts that are empty or hold one of the marks
    stay plain, without prefix and middle.  A null text is empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        found, sizes = [], []
        for text, widths, own in zip(texts, unit_widths(texts), zip(*(d.to_pylist() for d in draws), strict=True), strict=True):
            sizes.append(len(widths))
            found.append(rearrange(text.as_py() or "", widths, own, rates))
        columns = [sizes, *zip(*found, strict=True)] if found else [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", cut("text", *draws).alias("cut")).select("doc_id", "cut.*")


def original_text(output: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PREFIX_FIRST, F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == SUFFIX_FIRST, F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))).otherwise(output))
