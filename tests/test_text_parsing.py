"""Text and number parsing checked against Python on generated odd strings.

The strings are made up for the test from pools of awkward characters:
Unicode letters with special case rules, several kinds of white space,
punctuation, signs, dots, commas and exponents.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal, InvalidOperation, localcontext

from pyspark.sql import functions as F

from basketlens.functions.parsing import customer_id_from_text, price_from_text, quantity_from_text
from basketlens.functions.text import strip_space, title_case

LETTERS = list("abcxyzABCXYZéÉèÈłŁßẞİıΣσςΟΔÖöüÜçÇñÑǆǅǄ")
SPACES = [" ", "\t", "\n", "\xa0", " ", "　", "\x1c", "\x85"]
PUNCT = list("-'.,&()/_0123456789")


def _text_samples(n: int) -> list[str]:
    rnd = random.Random(17)
    pool = LETTERS * 3 + SPACES + PUNCT
    out = []
    for _ in range(n):
        core = "".join(rnd.choice(pool) for _ in range(rnd.randint(0, 14)))
        out.append(rnd.choice(["", " ", "\t", "\xa0"]) + core + rnd.choice(["", " ", "　", "\n"]))
    return out


def _number_samples(n: int) -> list[str]:
    rnd = random.Random(5)
    parts = ["", "+", "-", "0", "00", "7", "12", "26041", "9" * 20, ".", ".0", ".00", ".5", ".55555", "e3", "E-2", "e", ",", " ", "x", "d", "nan", "inf"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 4))) for _ in range(n)]


def _python_customer_id(s: str):
    t = s.strip(" \t\n\x0b\x0c\r")
    if not t or "_" in t:
        return None
    try:
        value = float(t)
    except ValueError:
        return None
    if not math.isfinite(value) or t.lower().lstrip("+-") in ("inf", "infinity", "nan"):
        return None
    if not any(ch in "123456789" for ch in t.lower().split("e")[0]):
        return "0"
    try:
        with localcontext() as ctx:
            ctx.prec = 100
            whole = int(Decimal(t))
    except InvalidOperation:
        return None
    return str(whole)


def _python_quantity(s: str):
    body = s[1:] if s[:1] in "+-" else s
    if "." in body:
        whole, frac = body.split(".", 1)
        if not frac or set(frac) != {"0"}:
            return None
        body = whole
    if not body.isdigit() or not body.isascii():
        return None
    value = int(s.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def _python_price(s: str):
    body = s[1:] if s[:1] in "+-" else s
    if not body or body == "." or not all(c.isdigit() and c.isascii() or c == "." for c in body) or body.count(".") > 1:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        value = Decimal(s).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")
        return value if abs(value) < Decimal(10) ** 14 else None


def test_strip_and_title_match_python(spark):
    samples = _text_samples(3000)
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select(
        "s", F.lower(strip_space(F.col("s"))).alias("desc"), strip_space(title_case(F.col("s"))).alias("country")
    ).collect()
    for r in got:
        assert r.desc == r.s.strip().lower(), r.s
        if _sigma_across_run(r.s):
            # Known difference: Python lowers a capital sigma by the letters
            # after an apostrophe or dot; title case here looks within one
            # run of letters only.
            continue
        assert r.country == r.s.title().strip(), r.s


def _sigma_across_run(s: str) -> bool:
    return any(c == "Σ" and i + 1 < len(s) and not s[i + 1].isalpha() for i, c in enumerate(s))


def test_numbers_match_python(spark):
    samples = _number_samples(3000)
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select(
        "s",
        customer_id_from_text(F.col("s")).alias("cid"),
        quantity_from_text(F.col("s")).alias("qty"),
        price_from_text(F.col("s")).alias("price"),
    ).collect()
    for r in got:
        assert r.cid == _python_customer_id(r.s), r.s
        assert r.qty == _python_quantity(r.s), r.s
        assert r.price == _python_price(r.s), r.s
