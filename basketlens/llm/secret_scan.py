"""Find credentials in texts: known formats, and values that would be hard to guess.

Known formats are assignments to credential names, access key ids and long hex
strings.  Beyond those, a value in a credential context is judged by how many
guesses it would take: the cheapest way to build it from words, dates, repeats,
keyboard walks and single characters.  Words are ranked by how often the
documents themselves use them.  ``secret: tomorrow`` is cheap, a random
password is not, so prose that merely mentions passwords is left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

KINDS = ("assign", "access", "hex", "hard")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = r"pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|auth(?:orization)?|bearer|pin"
#: A value after a credential name, up to white space or a quote.
_CONTEXT = re.compile(rf"""(?<![A-Za-z])(?:{_NAMES})["']?\x20*[:=]\x20*["']?([^\s"'<>]+)""", re.IGNORECASE | re.ASCII)
#: Texts without any of this hold no secret of any kind.
_ANY = rf"""(?i:(?:{_NAMES})["']?\x20*[:=])|AKIA[A-Z0-9]|[0-9a-f]{{24}}"""

#: Words that passwords are commonly made of, most common first.
COMMON_WORDS = (
    "password pass admin root user login welcome secret test guest hello love master dragon monkey letmein sunshine princess "
    "shadow football baseball superman batman summer winter spring autumn monday friday qwerty abc iloveyou access super star "
    "freedom whatever trustno money happy flower tiger computer internet server default change example tomorrow today token key"
).split()
COMMON_RANKS = {w: k for k, w in enumerate(COMMON_WORDS, 2)}
#: Words taken from the documents, how often each must occur, and the letters of the longest.
VOCABULARY, LEAST_USES, LONGEST = 50_000, 3, 30
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_PLACES = {c: (x, y) for y, row in enumerate(_ROWS) for x, c in enumerate(row)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
#: Values that take 10 to this power of guesses or more are secrets.
HARD = 10.0


def _character_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.islower() or c.isupper() else 33)


def guess_cost(value: str, ranks: dict[str, int] = COMMON_RANKS, limit: float = float("inf")) -> float:
    """The power of ten of the guesses that the cheapest description of ``value`` takes.

    ``cost[i]`` is the cheapest way to describe the first i characters; each
    part adds its own cost and a little for where it begins.  Descriptions that
    reach ``limit`` are not continued, so a long value takes time in proportion
    to its length, and the result is infinite if none stays below.
    """
    lower, size = value.lower(), len(value)
    cost = [0.0] + [float("inf")] * size
    repeats = [_lengths([value[i] == value[i + unit] for i in range(size - unit)]) for unit in (1, 2, 3, 4)]
    walks = _lengths([_beside(a, b) for a, b in zip(lower, lower[1:])])

    def offer(end: int, total: float) -> None:
        cost[end] = min(cost[end], total)

    for i in range(size):
        if cost[i] >= limit:
            continue
        base = cost[i] + 0.3 * (i > 0)
        offer(i + 1, cost[i] + _character_cost(value[i]))
        for end in range(i + 3, min(size, i + LONGEST) + 1):
            if (rank := ranks.get(lower[i:end])) is not None:
                offer(end, base + log10(rank) + 0.3 * (value[i:end] != lower[i:end]))
        if date := _DATE.match(value, i):
            offer(date.end(), base + log10(365 * 120 if date.end() - i > 4 else 120))
        for unit, same in enumerate(repeats, 1):
            times = 1 + (same[i] // unit if i < len(same) else 0)
            if times > 2 or times == 2 and unit > 1:
                offer(i + times * unit, base + sum(map(_character_cost, value[i : i + unit])) + log10(times))
        longest = i + 1 + (walks[i] if i < len(walks) else 0)
        # A long walk ends where it must, or within the length of a word.
        for end in {*range(i + 3, min(longest, i + LONGEST) + 1), *([longest] if longest >= i + 3 else [])}:
            offer(end, base + log10(len(_PLACES)) + 0.5 * log10(end - i) + 0.6)
    return cost[-1]


def _lengths(holds: list[bool]) -> list[int]:
    """How many values from each place on are true without a break."""
    out = [0] * len(holds)
    run = 0
    for i in range(len(holds) - 1, -1, -1):
        run = run + 1 if holds[i] else 0
        out[i] = run
    return out


def _beside(a: str, b: str) -> bool:
    """Whether two keys touch, or two characters follow each other."""
    if abs(ord(a) - ord(b)) == 1:
        return True
    (x, y), (u, v) = _PLACES.get(a, (99, 99)), _PLACES.get(b, (-99, -99))
    return y == v and abs(x - u) == 1


def word_ranks(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """Ranks of common password words and, after them, of the words that ``docs`` use most.

    Values after credential names don't count, so a password that many
    documents repeat does not become a word.
    """
    prose = F.regexp_replace(F.col(text_col), f"(?i){_CONTEXT.pattern}", " ")
    words = docs.select(F.explode(F.split(F.lower(prose), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, LONGEST))
    counted = checkpoint(words.groupBy("word").count().where(F.col("count") >= LEAST_USES))
    # The vocabulary ends between two of these classes of use, so no task sends words beyond it.
    size = F.floor(F.log2("count") * 16)
    least, total = None, 0
    for row in counted.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("count").alias("least")).orderBy(F.desc("size")).collect():
        total += row.words
        if total > VOCABULARY:
            break
        least = row.least
    used = counted.where(F.col("count") >= least).orderBy(F.desc("count"), "word").collect() if least else []
    return {w: k for k, w in enumerate(dict.fromkeys([*COMMON_WORDS, *(row.word for row in used)]), 2)}


def find_secrets(text: str, ranks: dict[str, int] = COMMON_RANKS) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of every secret, in order."""
    spans = {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6}
    spans |= {(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20}
    spans |= {(m.start(), 2, m.end()) for m in _HEX.finditer(text)}
    spans |= {(m.start(1), 3, m.end(1)) for m in _CONTEXT.finditer(text) if len(m[1]) >= 6 and guess_cost(m[1], ranks, HARD) >= HARD}
    return sorted(spans)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end`` (characters, from 0, end exclusive).

    A column of that name is replaced.  A null or empty text has an empty array.
    """
    docs = docs.drop("secrets")
    columns = docs.columns
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text_col))
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(columns.index(text_col))
            likely = pc.match_substring_regex(texts, _ANY).fill_null(False)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for row in pc.indices_nonzero(likely).to_pylist():
                found[row] = [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(texts[row].as_py(), ranks.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(item))], [*columns, "secrets"])

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("secrets", spans)]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: how many of each known format, and where all of them are."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
