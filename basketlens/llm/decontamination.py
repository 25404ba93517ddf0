"""Find benchmark items in documents, even with other numbers, names or units.

Both sides are reduced to templates: numbers, names and units become typed
placeholders.  Capitals tell names only in part, so each text has a template
for every way of reading them.  Windows of template words are hashed, and a document whose
windows cover most of an item holds that item or a re-parameterised copy.  The
values behind the placeholders must then correspond one to one: a copy that
turns 5 into 7 does so wherever 5 stands, chance matches do not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import text_bytes
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: Words of a window, the share of an item's windows that a document must hold,
#: and the benchmark items that all tasks get at a time.
WINDOW, SHARE, ITEM_BLOCK = 5, 0.8, 20_000
#: Templates of each text, which differ in what counts as a name.
FORMS = 3

UNITS = "mm cm m km in ft mi mg g kg t lb oz ml l s min h hz kb mb gb w kw v a c f % $ € £ usd eur gbp".split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (0x1111111111111111, 0x2222222222222222, 0x3333333333333333))
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMERIC = _DIGIT.copy()
_NUMERIC[list(b".,-+:/%$")] = True
_ENDING = np.zeros(256, bool)
_ENDING[list(b".!?:;\"'")] = True


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes.column_bytes(pa.array(words))
    return np.sort(text_bytes.SpanHashes(data)(offsets[:-1], offsets[1:]))


_UNIT_HASHES = _hashes_of(UNITS)


def _trim(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of words without one closing full stop, comma or the like."""
    last = data[ends - 1]
    closing = ((last == 46) | (last == 44) | (last == 59) | (last == 58) | (last == 33) | (last == 63)) & (ends - starts > 1)
    return ends - closing


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Row, template hashes in each of the ``FORMS`` and own hash of each word.

    A word is a number if it has a digit and nothing but digits and number
    signs, and a unit if it is one of ``UNITS`` after a number.  Names are, in
    the first form, words with a capital inside a sentence; in the second, all
    capitalised words that the text has so somewhere and never in lower case;
    in the third, none.  Other words stand for themselves in either case.
    """
    rows, starts, ends = text_bytes.words(data, offsets)
    if not len(rows):
        return rows, [np.zeros(0, np.uint64)] * FORMS, np.zeros(0, np.uint64)
    stops = _trim(data, starts, ends)
    own = text_bytes.SpanHashes(data)(starts, stops)
    count = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    digits, numeric = count(_DIGIT[data]), count(_NUMERIC[data])
    number = (digits[stops] > digits[starts]) & (numeric[stops] - numeric[starts] == stops - starts)
    inside = np.concatenate([[False], (rows[1:] == rows[:-1]) & ~_ENDING[data[ends[:-1] - 1]]])
    # A line feed before a word starts a sentence too.
    inside &= data[np.maximum(starts, 1) - 1] != 10
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    after_number = np.concatenate([[False], number[:-1] & (rows[1:] == rows[:-1])])
    place = np.minimum(np.searchsorted(_UNIT_HASHES, own), len(_UNIT_HASHES) - 1)
    unit = after_number & (_UNIT_HASHES[place] == own)
    placed = inside & capital
    # Only words that are capitalised somewhere can be names; few enough to compare within each text.
    of_text = own ^ text_bytes.mix(rows.astype(np.uint64) + np.uint64(1))
    names = np.unique(of_text[placed])
    names = names[~np.isin(names, of_text[~capital])]
    blind = np.where(number, NUMBER, np.where(unit, UNIT, own))
    return rows, [np.where(is_name & ~number & ~unit, NAME, blind) for is_name in (placed, capital & np.isin(of_text, names))] + [blind], own


def _all_windows(rows: np.ndarray, forms: list[np.ndarray], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The windows of each form; hashes of different forms never meet."""
    found = [_windows(rows, template, size) for template in forms]
    return [(at, hashes ^ np.uint64(form * 0x5851F42D4C957F2D & (2**64 - 1))) for form, (at, hashes) in enumerate(found)]


def _windows(rows: np.ndarray, template: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of ``size`` words within a row."""
    n = len(rows) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    mixed = template[:n].copy()
    for k in range(1, size):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + template[k : k + n]
    whole = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return whole, text_bytes.mix(mixed[whole])


def _line_hashes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each span that is not blank, without white space at its ends."""
    starts, ends = text_bytes.strip(data, starts, ends)
    some = ends > starts
    starts, ends = starts[some], ends[some]
    return np.searchsorted(offsets, starts, "right") - 1, text_bytes.SpanHashes(data)(starts, ends)


class _Items:
    """Windows of benchmark items, looked up by hash."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        data, offsets = text_bytes.column_bytes(pa.array(texts, pa.string()))
        rows, forms, own = templates(data, offsets)
        self.ids, self.window = ids, window
        words_of = np.bincount(rows, minlength=len(ids))
        # Each form of an item is looked up like an item of its own.
        self.own = np.tile(own, FORMS)
        self.slots = np.isin(np.concatenate(forms), [NUMBER, NAME, UNIT])
        found = _all_windows(rows, forms, window)
        at = np.concatenate([x + form * len(own) for form, (x, _) in enumerate(found)])
        hashes = np.concatenate([x for _, x in found])
        rows = np.concatenate([rows + form * len(ids) for form in range(FORMS)])
        # A window of placeholders alone says nothing.
        plain = np.concatenate([[0], np.cumsum(~self.slots)])
        telling = plain[at + window] > plain[at]
        at, hashes = at[telling], hashes[telling]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at, self.rows = hashes[order], at[order], rows[at[order]] if len(at) else at
        self.total = self._totals()
        self.filter = np.zeros(1 << 24, bool)
        self.filter[self.hashes >> np.uint64(40)] = True
        # Items without a window, by the hash of their text.
        self.short: dict[int, list] = defaultdict(list)
        for k, code in zip(*(x.tolist() for x in _line_hashes(data, offsets, offsets[:-1], offsets[1:]))):
            if words_of[k] < window:
                self.short[code].append(ids[k])
        self.short_hashes = np.array(list(self.short), np.uint64)

    def _totals(self) -> np.ndarray:
        pairs = np.unique(np.stack([self.rows.astype(np.uint64), self.hashes]), axis=1)[0].astype(np.int64)
        return np.bincount(pairs, minlength=FORMS * len(self.ids))

    def found_short(self, data: np.ndarray, offsets: np.ndarray) -> set[tuple]:
        """Rows that hold a short item as a line of its own, with the item."""
        if not self.short:
            return set()
        rows, hashes = _line_hashes(data, offsets, *text_bytes.lines(data, offsets)[1:])
        hit = np.isin(hashes, self.short_hashes)
        return {(row, item) for row, code in zip(rows[hit].tolist(), hashes[hit].tolist()) for item in self.short[code]}

    def found(self, at: np.ndarray, hashes: np.ndarray, own: np.ndarray, share: float, consistent: float) -> list[tuple]:
        """Items that one document's matching windows cover: id, share of windows, and share of consistent slots, in the form that fits best."""
        seen: dict[int, set] = defaultdict(set)
        values: dict[int, Counter] = defaultdict(Counter)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        for place, code, a, b in zip(at.tolist(), hashes.tolist(), low.tolist(), high.tolist()):
            for k in range(a, b):
                item, start = int(self.rows[k]), int(self.at[k])
                seen[item].add(code)
                for step in np.flatnonzero(self.slots[start : start + self.window]).tolist():
                    values[item][int(self.own[start + step]), int(own[place + step])] += 1
        best: dict[int, tuple] = {}
        for item, codes in seen.items():
            covered = len(codes) / self.total[item]
            if covered >= share and (agree := _consistency(values[item])) >= consistent:
                k = item % len(self.ids)
                best[k] = max(best.get(k, (0, 0)), (covered, agree))
        return [(self.ids[k], *fit) for k, fit in best.items()]


def _consistency(pairs: Counter) -> float:
    """Share of slot pairs that agree with a one-to-one mapping of values."""
    there, back, agree = {}, {}, 0
    for (a, b), n in pairs.most_common():
        if there.setdefault(a, b) == b and back.setdefault(b, a) == a:
            agree += n
    return agree / total if (total := pairs.total()) else 1.0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, share: float = SHARE, consistent: float = 0.8
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``covered`` and ``consistency``.

    ``benchmark`` has ``item_id`` and ``text``.  An item counts as held if
    ``share`` of its distinct windows occur in the document and the slots'
    values correspond in ``consistent`` of cases.  An item shorter than a window
    is held by documents that have it, word for word, as a line of its own:
    within a sentence it may be ordinary speech.  Null or blank texts match
    nothing.  The benchmark is sent to all tasks in
    blocks of ``ITEM_BLOCK`` items, each a pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = max(1, -(-items.count() // (ITEM_BLOCK // 2)))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("covered", T.DoubleType()), T.StructField("consistency", T.DoubleType())]
    )

    def search(block: int) -> DataFrame:
        rows = items.where(part == block).collect()
        shared = spark.sparkContext.broadcast(_Items([r.item_id for r in rows], [r.text for r in rows], window))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                found = []
                for first, data, offsets in text_bytes.runs(batch.column(1)):
                    found += [(first + row, item, 1.0, 1.0) for row, item in known.found_short(data, offsets)]
                    rows, forms, own = templates(data, offsets)
                    hits = []
                    for at, hashes in _all_windows(rows, forms, window):
                        maybe = np.flatnonzero(known.filter[hashes >> np.uint64(40)])
                        maybe = maybe[np.isin(hashes[maybe], known.hashes)]
                        hits.append((at[maybe], hashes[maybe]))
                    at, hashes = (np.concatenate(x) for x in zip(*hits))
                    order = np.argsort(at, kind="stable")
                    at, hashes = at[order], hashes[order]
                    for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(rows[at])) + 1) if len(at) else []:
                        row = first + int(rows[at[group[0]]])
                        found += [(row, *hit) for hit in known.found(at[group], hashes[group], own, share, consistent)]
                if found:
                    at, ids, covered, agree = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(ids), pa.array(covered, pa.float64()), pa.array(agree, pa.float64())], schema.names)

        return docs.select(id_col, text_col).mapInArrow(scan, schema)

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents without an id stay."""
    leaking = checkpoint(find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("__leaking")).distinct())
    return docs.join(leaking, F.col(id_col) == F.col("__leaking"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return find_leaks(read("documents"), read("benchmark"))
