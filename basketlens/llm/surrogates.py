"""Replace personal data by surrogates of the same kind.

Every e-mail address, phone number, card number, IP address and introduced
name gets a replacement drawn with a secret key.  The same value is replaced
alike in all documents, so texts still refer to the same person; different
values get different surrogates, which a check over all distinct values
enforces.  Digits stay digits, capitals stay capitals, accented letters stay
in their script, and a name keeps its gender.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: Titles in English, German, French and Spanish, by the gender they tell.
_MALE_TITLES = r"Mr\.?|Herrn?|M\.|Monsieur|Sr\.?|Señor|Don"
_FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Mlle\.?|Madame|Mademoiselle|Sra\.?|Srta\.?|Señora|Señorita|Doña"
_OTHER_TITLES = r"Dr\.?|Dra\.?|Prof\.?|Professor"
_TITLES = rf"(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_OTHER_TITLES})"
_INTRODUCTIONS = r"(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es)"
_UPPER = "A-ZÀ-ÖØ-ÞĀĂĄĆČĎĐĒĘĚĞĪİŁŃŇŌŐŒŘŚŞŠŤŪŮŰŸŹŻŽΑ-ΩА-ЯЁ"
_CAPITAL = rf"[{_UPPER}][^\W\d_]*(?:['’-][{_UPPER}][^\W\d_]*)*"
_PARTICLE = r"(?:von|van|vom|zu|zur|de|del|der|den|des|du|di|da|la|las|le|los|y)"
#: More words of a name; a single capital before one may have a full stop.
_MORE = rf"(?:(?:(?<=\b[{_UPPER}])\.)? (?:{_PARTICLE} ){{0,3}}{_CAPITAL}){{0,4}}"

_PHONES = (
    # International, in any groups.
    r"(?<![\w+])\+\d(?:[ ./-]?\(?\d\)?){7,14}(?![\w-])",
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])",
    # With the 0 of national calls, but no date.
    r"(?<![\w+.,/-])(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))(?:0[1-9]|\(0[1-9]\d{0,3}\)(?=[ ./-]?\d{3}))(?:[ ./-]?\d){6,10}(?<=\d\d)(?![\w-])",
    # Spanish and North American ones without it.
    r"(?<![\w+.,/-])(?:[6-9]\d\d(?:[ .-]\d\d){3}|9\d[ .-]\d{3}(?:[ .-]\d\d){2}|[67]\d{8}|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-]?)[2-9]\d\d[ .-]?\d{4})(?![\w-])",
)
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,256}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": "|".join(_PHONES),
    "name": rf"\b(?P<title>(?:{_TITLES} )*(?:(?:Mr|Mrs|Ms)\. (?!(?:and|or|{_TITLES}) )(?=[^\W\d_])|{_TITLES} (?=[{_UPPER}])|{_INTRODUCTIONS} (?=[{_UPPER}])))(?P<who>(?:{_CAPITAL}|[^\W\d_]+){_MORE})",
}
_FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_NAME_WORD = re.compile(rf"\b(?!{_PARTICLE}\b)[^\W\d_]+")
_FEMALE, _MALE = (re.compile(rf"(?:^|\s)(?:{titles})\s") for titles in (_FEMALE_TITLES, _MALE_TITLES))
#: Texts without any of this hold nothing to replace.
_ANY = rf"@|\d[ ./()-]*\d[ ./()-]*\d[ ./()-]*\d|{_TITLES} |{_INTRODUCTIONS} "

#: Given names that tell a gender; for others a title before the whole name does.
FEMALE = "Alice Anna Clara Elena Emma Grace Julia Laura Maria Nora Olivia Paula Rosa Sarah Sofia Vera".split()
MALE = "Adam Ben Carl David Eric Felix Henry Jack Leon Martin Oscar Paul Robert Simon Thomas Victor".split()
#: What names are built of once the common ones are used up.
_PARTS = "al an be bri ca da do el em fa ga hel is jo ka li lo ma mi na or pe ra ro sa si ta ti va wi".split()
FEMALE_ENDINGS, MALE_ENDINGS = ("na", "lia", "ra", "sa", "tta"), ("bert", "fred", "mund", "ric", "ton")

_PLAIN = "abcdefghijklmnopqrstuvwxyz"
_ACCENTED = "àáâäçèéêëìíîïñòóôöùúûü"
_GREEK, _CYRILLIC = "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзиклмнопрстуфхцчшэюя"


@lru_cache(maxsize=4096)
def _alphabet(letter: str) -> str:
    """Letters of the same script that may stand for a lower-case or caseless ``letter``."""
    for letters in (_PLAIN, _ACCENTED, _GREEK, _CYRILLIC):
        if letter in letters:
            return letters
    script = lambda c: unicodedata.name(c, "").split(" ")[0]
    start = ord(letter) & ~0xFF
    near = (chr(c) for c in range(start, start + 256))
    same = "".join(c for c in near if unicodedata.category(c) == unicodedata.category(letter) and script(c) == script(letter) and c == c.lower())
    return same if len(same) > 1 else _PLAIN


def _luhn(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _may_hold_data(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _ANY).fill_null(False)


def _entities(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and gender (1 female, -1 male, 0 not told) of each piece of personal data, in order."""
    found, genders = [], {}
    for m in _FINDER.finditer(text):
        if m.lastgroup != "name":
            found.append((m.lastgroup, m.start(), m.end(), 0))
            continue
        gender = 1 if _FEMALE.search(m["title"]) else -1 if _MALE.search(m["title"]) else 0
        words = list(_NAME_WORD.finditer(text, m.start("who"), m.end("who")))
        for k, w in enumerate(words):
            # The last of several words is a family name.
            told = gender if k < len(words) - 1 else 0
            found.append(("name", w.start(), w.end(), told))
            if len(w[0]) > 1 and w[0][0].isupper():
                genders[w[0]] = genders[w[0].upper()] = told
    if genders:
        taken = sorted((a, b) for _, a, b, _ in found)
        starts = [a for a, _ in taken]
        for w in re.finditer(r"[^\W\d_]+", text):
            if w[0] in genders:
                k = bisect_right(starts, w.start()) - 1
                if k < 0 or taken[k][1] <= w.start():
                    found.append(("name", w.start(), w.end(), 0))
    return sorted(found, key=lambda e: e[1])


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each piece of personal data; each word of a name is one, wherever the text repeats it."""
    return [e[:3] for e in _entities(text)]


def _plain_form(kind: str, value: str) -> str:
    """A name in capitals is the same name."""
    return value.capitalize() if kind == "name" and len(value) > 1 and value.isupper() else value


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0, gender: int = 0) -> str:
    """A replacement of the same format, which differs from ``value`` and between attempts.

    A given name keeps its gender in every attempt.  The first one takes a
    common name, later ones build names of more and more parts.  Every other
    kind, too, draws from more values the more attempts have failed: later
    surrogates are a little longer, so that even all 26 initials find one.
    """
    canonical = value.lower() if kind == "email" else value
    more = attempt // 2
    stream = int.from_bytes(b"".join(hmac.digest(key, f"{kind}\0{canonical}\0{attempt}\0{k}".encode(), "sha256") for k in range(1 + (len(value) + more) // 12)))

    def draw(n: int) -> int:
        nonlocal stream
        stream, left = divmod(stream, n)
        return left

    if kind == "ip":
        return _address(draw, attempt)
    if kind == "name":
        known = value.capitalize()
        gender = 1 if known in FEMALE else -1 if known in MALE else gender
        if gender:
            names, endings = (FEMALE, FEMALE_ENDINGS) if gender > 0 else (MALE, MALE_ENDINGS)
            others = [n for n in names if n != known]
            new = others[draw(len(others))] if attempt == 0 else "".join(_PARTS[draw(len(_PARTS))] for _ in range(2 + attempt // 3)).capitalize() + endings[draw(len(endings))]
            return new if new != known else surrogate(kind, value, key, attempt + 1, gender)
    local = value.partition("@")[0] if kind == "email" else value
    out = []
    for c in local:
        if c.isdigit():
            out.append(str(draw(10)))
        elif c.isalpha():
            letters = _alphabet(c.lower() if len(c.lower()) == 1 else c)
            new = letters[draw(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    if kind in ("name", "email"):
        letters = _alphabet(local[-1].lower()) if local[-1].isalpha() and len(local[-1].lower()) == 1 else _PLAIN
        # A short local part could not keep all addresses apart.
        out += [letters[draw(len(letters))] for _ in range(more + (max(0, 8 - len(local)) if kind == "email" else 0))]
    else:
        out += [str(draw(10)) for _ in range(more)]
    new = "".join(out) + ("@example.com" if kind == "email" else "")
    if kind == "card" and _luhn("".join(filter(str.isdigit, value))):
        last = max(k for k, c in enumerate(new) if c.isdigit())
        new = next(x for d in "0123456789" if _luhn("".join(filter(str.isdigit, x := new[:last] + d + new[last + 1 :]))))
    return new if new != value else surrogate(kind, value, key, attempt + 1, gender)


def _address(draw, attempt: int) -> str:
    """An address that belongs to nobody: of a private network, of the reserved range above 240, then of the IPv6 range for examples."""
    if attempt < 2:
        return f"10.{draw(256)}.{draw(256)}.{1 + draw(254)}"
    if attempt < 4:
        return f"{240 + draw(15)}.{draw(256)}.{draw(256)}.{1 + draw(254)}"
    return "2001:db8:" + ":".join(f"{draw(65536):x}" for _ in range(6))


def _surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and a surrogate that no other value has and that is no real value itself."""

    def propose(attempt: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = [surrogate(kind, value, key, attempt, gender) for kind, value, gender in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "gender", "surrogate"])

        return run

    schema = "kind string, value string, gender int, surrogate string"
    # A name has one surrogate, so one gender: the one that most mentions tell.
    real = checkpoint(entities.groupBy("kind", "value").agg(F.signum(F.sum("gender")).cast("int").alias("gender")))
    settled, open_, attempt = None, real, 0
    while True:
        proposed = open_.mapInArrow(propose(attempt), schema).withColumn("old", F.lit(attempt))
        everyone = proposed if settled is None else settled.withColumn("old", F.lit(-1)).unionByName(proposed)
        place = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("old", "value"))
        taken = real.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        judged = checkpoint(everyone.withColumn("place", place).join(taken, ["kind", "surrogate"], "left").withColumn("good", (F.col("place") == 1) & F.col("taken").isNull()))
        settled, open_ = judged.where("good").select("kind", "value", "gender", "surrogate"), judged.where("not good").select("kind", "value", "gender")
        if open_.isEmpty():
            return settled.drop("gender")
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and ``n_replaced``, the number of replacements.

    Only documents that may hold personal data are shuffled; for that, ``docs``
    is read once more.  Null and empty texts stay as they are.  A column
    ``n_replaced`` of the input is replaced.
    """
    docs = docs.drop("n_replaced")
    item = pa.struct([("kind", pa.string()), ("value", pa.string()), ("gender", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row in pc.indices_nonzero(_may_hold_data(batch.column(0))).to_pylist():
                text = batch.column(0)[row].as_py()
                if spans := _entities(text):
                    rows.append(text)
                    found.append([{"kind": k, "value": _plain_form(k, text[a:b]), "gender": g, "start": a, "end": b} for k, a, b, g in spans])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array(found, pa.list_(item))], ["text", "entities"])

    found = checkpoint(docs.select(text_col).mapInArrow(detect, "text string, entities array<struct<kind string, value string, gender int, start int, end int>>").select(F.md5("text").alias("text_key"), "entities").dropDuplicates(["text_key"]))
    each = found.select("text_key", F.explode("entities").alias("e")).select("text_key", "e.*")
    surrogates = checkpoint(_surrogate_table(each, key))
    edits = each.join(surrogates, ["kind", "value"]).groupBy(F.col("text_key").alias("__text_key")).agg(F.array_sort(F.collect_list(F.struct("start", "end", "surrogate"))).alias("__edits"))
    # Written first, so that Spark can split the join where very many documents share a text.
    edits = checkpoint(edits)
    columns = docs.columns
    at = columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, edits = batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist()
            counts = [len(e or ()) for e in edits]
            for row, changes in enumerate(edits):
                if changes:
                    parts, done = [], 0
                    for e in changes:
                        old, new = texts[row][e["start"] : e["end"]], e["surrogate"]
                        parts += [texts[row][done : e["start"]], new.upper() if old.isupper() and len(old) > 1 else new]
                        done = e["end"]
                    texts[row] = "".join([*parts, texts[row][done:]])
            arrays = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts, pa.int64())], [*columns, "n_replaced"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.LongType())])

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pc.invert(_may_hold_data(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([0] * rest.num_rows, pa.int64())], [*columns, "n_replaced"])

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_may_hold_data(batch.column(at)))

    keyed = docs.mapInArrow(touched, docs.schema).withColumn("__key", F.md5(text_col))
    rewritten = keyed.join(edits, F.col("__key") == F.col("__text_key"), "left").select(*columns, "__edits").mapInArrow(rewrite, schema)
    return docs.mapInArrow(untouched, schema).unionByName(rewritten)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes = hashlib.sha256(b"replace this key").digest()) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return replace_personal_data(docs, key)
