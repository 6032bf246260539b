"""Secret scan with linking of credentials that come in several parts.

Strong patterns are reported wherever they stand.  Weak ones (an account name, a value
that only looks like a key, a service address) are reported only where complementary
parts stand in the same scope, found by an interval join of the parts' positions.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
SCOPE_CHARS = 300

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WEAK = {
    "identifier": re.compile(r"""\b(?:user(?:name)?|login|client_?id|account(?:_?id)?|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
                             re.ASCII | re.IGNORECASE),
    "key": re.compile(r"""\b(?:pwd|pass|auth|credentials?|private_?key|access_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=!@-]{6,}""",
                      re.ASCII | re.IGNORECASE),
    "endpoint": re.compile(r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb)://[^\s"'<>]{4,}""", re.ASCII),
}
#: Which other kinds make a weak part credible.
_COMPLEMENTS = {
    "identifier": ("key", "assign", "hex"),
    "key": ("identifier", "endpoint", "access"),
    "endpoint": ("key", "assign"),
}

SPANS = "array<struct<kind:string,start:long,end:long>>"


def _strong(text: str) -> dict[str, list[tuple[int, int]]]:
    return {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in _ACCESS.finditer(text) if len(m[0]) >= 20],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }


def _near(span: tuple[int, int], others: list[tuple[int, int]], ends: list[int]) -> bool:
    """Whether a span of the sorted ``others`` meets the scope around ``span`` without touching it."""
    for i in range(bisect_left(ends, span[0] - SCOPE_CHARS), len(others)):
        start, end = others[i]
        if start > span[1] + SCOPE_CHARS:
            return False
        if end <= span[0] or start >= span[1]:
            return True
    return False


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of one text in code points, by start and then kind."""
    if not text:
        return []
    parts = _strong(text)
    if "=" in text or ":" in text:
        parts |= {kind: [m.span() for m in pattern.finditer(text)] for kind, pattern in _WEAK.items()}
    ends = {kind: [e for _, e in spans] for kind, spans in parts.items()}
    kept = [(kind, *span) for kind, spans in parts.items() for span in spans
            if kind not in _COMPLEMENTS or any(
                _near(span, parts[other], ends[other]) for other in _COMPLEMENTS[kind])]
    return sorted(kept, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``, all spans found in the whole text; empty for null or empty texts.

    Rows and all other columns stay as they are; a column named secrets is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(x)])

    return docs.withColumn("secrets", spans(F.col(text)))


def redacted(text: str = "text", mark: str = "[secret]") -> Column:
    """The text with every span of ``secrets`` replaced by ``mark``; overlapping spans become one."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(x, spans):
            if x is None or spans is None or len(spans) == 0:
                return x
            out, upto = [], 0
            for s in spans:
                if s["start"] >= upto:
                    out += [x[upto:s["start"]], mark]
                upto = max(upto, s["end"])
            return "".join([*out, x[upto:]])
        return pd.Series([one(x, s) for x, s in zip(texts, found)], dtype=object)

    return F.when(F.size("secrets") > 0, cut(F.col(text), F.col("secrets"))).otherwise(F.col(text))
