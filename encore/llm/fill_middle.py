"""Turning texts into fill-in-the-middle training examples, and back.

A text is cut at two line starts into prefix, middle and suffix, and written down with the middle last,
each piece behind its marker, so that a model learns to fill a gap from both sides. The work is done on
whole Arrow columns: the lines of all texts of a batch lie in one flat array, each with the number of
its text and its place in it, are sorted into roles by place, and are joined again text by text.
"""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import documents

#: Before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Percentage of texts that are rearranged, and of these the percentage that begin with the suffix.
RATE = 100
SUFFIX_FIRST_RATE = 50
SEED = 7
_EXAMPLE = "output string, form string, n long, prefix_chars long, middle_chars long"


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must be recognisable wherever they stand: none may hold another or begin like another, or itself, ends."""
    clash = any(a in b for a, b in permutations(markers, 2)) or any(
        a[:i] == b[-i:] for a in markers for b in markers for i in range(1, min(len(a), len(b))))
    if clash or not all(markers):
        raise ValueError(f"these markers can be taken for each other: {markers}")


def _pieces(texts: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """How many lines each text has, and its prefix, middle and suffix.

    `cuts` holds two rows of unsigned numbers; their remainders modulo lines + 1 are the places of the cuts.
    """
    split = pc.split_pattern(texts, "\n")
    found = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    # what follows the last line break is a line only if it isn't empty
    lines = found - pc.or_(pc.ends_with(texts, "\n"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
    first, second = np.sort(cuts % (lines + 1), axis=0)

    parent = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    place = np.arange(len(parent)) - (np.cumsum(found) - found)[parent]
    breaks = pc.if_else(pa.array(place < found[parent] - 1), "\n", "")
    units = pc.binary_join_element_wise(pc.list_flatten(split), breaks, "")
    role = (place >= first[parent]).astype(np.int8) + (place >= second[parent])
    pieces = []
    for number, sizes in enumerate((first, second - first, found - second)):
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(ends, units.filter(pa.array(role == number))), ""))
    return lines, pieces


def example(doc_id: Column, text: Column, rate: int = RATE, suffix_first_rate: int = SUFFIX_FIRST_RATE, seed: int = SEED,
            markers: tuple[str, str, str] = MARKERS) -> Column:
    """The example made from a text: a struct of output, form, n, prefix_chars and middle_chars.

    `form` is psm (prefix, suffix, middle), spm (suffix first) or plain. The output of a plain example is the
    text itself; it has no pieces, so their lengths in characters are null. Plain are empty texts, those that
    hold a marker already, and all but `rate` percent of the others. `n` is the number of lines. Only seed and
    doc_id decide on form and cuts: equal ids are treated alike, and null is an id of its own. A null text is
    an empty one.
    """
    _check(markers)

    @F.arrow_udf(_EXAMPLE)
    def arrange(texts: pa.Array, first: pa.Array, second: pa.Array, chosen: pa.Array, suffix_first: pa.Array) -> pa.Array:
        lines, (prefix, middle, suffix) = _pieces(texts, np.stack([first.to_numpy(), second.to_numpy()]))
        plain = pc.or_(pc.equal(texts, ""), pc.invert(chosen))
        for marker in markers:
            plain = pc.or_(plain, pc.match_substring(texts, marker))
        one, two, three = markers
        moved = pc.binary_join_element_wise(
            pc.if_else(suffix_first, two, one), pc.if_else(suffix_first, suffix, prefix),
            pc.if_else(suffix_first, one, two), pc.if_else(suffix_first, prefix, suffix), three, middle, "")
        form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
        sizes = [pc.if_else(plain, None, pc.utf8_length(piece).cast(pa.int64())) for piece in (prefix, middle)]
        return pa.StructArray.from_arrays([pc.if_else(plain, texts, moved), form, pa.array(lines), *sizes],
                                          ["output", "form", "n", "prefix_chars", "middle_chars"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    return arrange(F.coalesce(text, F.lit("")), *draws[:2], draws[2] % 100 < rate, draws[3] % 100 < suffix_first_rate)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which an example was made."""
    _check(markers)

    @F.arrow_udf("string")
    def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        plain, suffix_first = pc.equal(forms, "plain"), pc.equal(forms, "spm")
        parts = pc.split_pattern_regex(pc.if_else(plain, "".join(markers), outputs), "|".join(map(re.escape, markers)))
        one, two, middle = (pc.list_element(parts, i) for i in (1, 2, 3))
        text = pc.binary_join_element_wise(pc.if_else(suffix_first, two, one), middle, pc.if_else(suffix_first, one, two), "")
        return pc.if_else(plain, outputs, text)

    return rebuild(output, form)


def fill_in_middle(docs: DataFrame, rate: int = RATE, suffix_first_rate: int = SUFFIX_FIRST_RATE, seed: int = SEED,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The documents with each text replaced by its example; other columns stay as they are."""
    return docs.withColumn("text", example(docs["doc_id"], docs["text"], rate, suffix_first_rate, seed, markers)["output"])


def run_fill_in_middle(spark: SparkSession, location: str) -> DataFrame:
    """Form and sizes of every document's example, with digests of the example and of the text rebuilt from it."""
    docs = documents(spark, location)
    made = docs.select("doc_id", example(docs["doc_id"], docs["text"]).alias("example")).select("doc_id", "example.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
