"""Rearrange documents for fill-in-the-middle training.

A document is cut twice at random, and its middle is moved to the end behind
markers, so that a model learns to fill a gap from both sides. Texts are cut as
bytes, while lengths are reported in characters. The two are converted by a sparse
index: only characters of several bytes are listed, with the bytes they have in
excess of one. A binary search finds how many lie before a cut, and plain ASCII
stretches cost nothing but a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Bytes that a character has in excess of one, by its first byte; -1 for the bytes that follow.
_EXCESS = np.select([np.arange(256) < 0x80, np.arange(256) < 0xC0, np.arange(256) < 0xE0, np.arange(256) < 0xF0], [0, -1, 1, 2], 3)


class CharacterIndex:
    """Converts between byte and character positions in UTF-8 text."""

    def __init__(self, data: np.ndarray):
        excess = _EXCESS[data[data >= 0xC0]]
        self.at = np.flatnonzero(data >= 0xC0)
        self.before = np.concatenate([[0], np.cumsum(excess)])
        self.at_character = self.at - self.before[:-1]

    def characters(self, at_byte: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte position, which must be a character's start or the end."""
        return at_byte - self.before[np.searchsorted(self.at, at_byte)]

    def bytes(self, at_character: np.ndarray) -> np.ndarray:
        """Where each character begins."""
        return at_character + self.before[np.searchsorted(self.at_character, at_character)]


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text may be cut: before every run of ASCII letters and every other character.

    Returns the byte positions of all texts and the index of each text's first one (with the total).
    """
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    cuts = np.flatnonzero(begins)
    return cuts, np.searchsorted(cuts, offsets)


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", seed: int = 1, percent: int = 90, spm_percent: int = 20, by_character: bool = False
) -> DataFrame:
    """Every document with its text rearranged, or as it is for the rest beyond ``percent``.

    Cuts fall between words, or with ``by_character`` between any two characters, and
    depend on ``seed`` and the id only. ``form`` is ``psm`` for the order prefix,
    suffix, middle, ``spm`` for suffix, prefix, middle, and ``plain`` for unchanged
    texts: those that are empty, that hold a marker, or that were not drawn.

    Returns the id, ``n`` (places to cut at, the end not counted), ``form``,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and ``output``. A NULL text
    is empty; a NULL id draws like an empty one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.text_bytes(batch.column("text"))
            index = CharacterIndex(data)
            h = np.stack([batch.column(f"h{k}").to_numpy() for k in (1, 2, 3, 4)])
            if by_character:
                firsts = index.characters(offsets)
                n = np.diff(firsts)
                cuts = index.bytes(firsts[:-1] + np.sort(h[:2] % (n + 1), axis=0))
            else:
                places, firsts = word_cuts(data, offsets)
                n = np.diff(firsts)
                drawn = np.sort(h[:2] % (n + 1), axis=0)
                cuts = np.where(drawn < n, np.append(places, 0)[firsts[:-1] + np.minimum(drawn, n)], offsets[1:])
            spans = np.diff(index.characters(np.stack([offsets[:-1], *cuts])), axis=0)
            text, forms, outputs = data.tobytes(), [], []
            for k in range(len(n)):
                (a, d), (b, c) = offsets[k : k + 2].tolist(), cuts[:, k].tolist()
                whole = text[a:d]
                if not whole or h[2, k] % 100 >= percent or any(m.encode() in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append(PLAIN)
                    outputs.append(whole)
                    continue
                forms.append(SPM if h[3, k] % 100 < spm_percent else PSM)
                prefix, suffix = PREFIX.encode() + text[a:b], SUFFIX.encode() + text[c:d]
                outputs.append((suffix + prefix if forms[-1] == SPM else prefix + suffix) + MIDDLE.encode() + text[b:c])
            plain = np.array([form == PLAIN for form in forms], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n),
                    pa.array(forms, pa.string()),
                    pa.array(spans[0], mask=plain),
                    pa.array(spans[1], mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    drawn = docs.select(F.col(id_col).alias("id"), "text", *_draws(id_col, seed))
    done = drawn.mapInArrow(rearrange, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return done.withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from.

    The text itself holds no marker, so the first of each kind is the one put in.
    """
    body = F.substr(output, F.lit(len(PREFIX) + 1))
    first = F.split(body, F.when(form == SPM, F.lit(PREFIX)).otherwise(F.lit(SUFFIX)), 2)
    last = F.split(first[1], MIDDLE, 2)
    psm, spm = F.concat(first[0], last[1], last[0]), F.concat(last[0], last[1], first[0])
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)
