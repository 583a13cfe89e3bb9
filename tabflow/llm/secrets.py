"""Finding secrets: known patterns, and strings too random to be ordinary text.

Keys made by a machine use every sign of their encoding alike. Each long token gets the
smallest usual encoding that holds its signs, and a battery of tests under it: are the signs
uniform (chi-squared), do kinds of signs alternate often enough (runs), does a sign predict
the next (serial correlation)? Tokens that pass are held against the signs of ordinary text
in the same corpus. Short tokens look random by chance more easily, so the false-discovery
rate is held in each class of length on its own.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.tables import read, store
from tabflow.llm.words import pieces, utf8

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
LEAST_VALUE = 12

#: Alphabets of usual encodings, smallest first.
ENCODINGS = [string.digits, "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/",
             string.digits + string.ascii_letters + "-_", string.digits + string.ascii_letters + "+/-_"]
KIND_OF_SIGN = np.zeros(256, np.int64)
for _n, _signs in enumerate((string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/-_"), 1):
    KIND_OF_SIGN[list(_signs.encode())] = _n
#: A random token fails one of the tests about once in 10,000 times.
FAR = 4.0
FALSE_SHARE = 0.01
LENGTHS = [24, 32, 48]
BINS_A_NAT = 4

SPAN = "struct<start: int, kind: int, end: int>"
SCAN = (f"known array<{SPAN}>, tokens array<struct<start: int, end: int, code: int, repeats: long, changes: int, "
        "random: boolean>>, signs array<long>")
_SPANS = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))
_TOKENS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("code", pa.int32()), ("repeats", pa.int64()),
                              ("changes", pa.int32()), ("random", pa.bool_())]))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the known patterns match."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def change_rate(alphabet: str) -> float:
    """How often neighbours differ in kind when all signs of an encoding are equally likely."""
    shares = np.bincount(KIND_OF_SIGN[list(alphabet.encode())]) / len(alphabet)
    return 1 - float((shares ** 2).sum())


def examine(token: str) -> tuple[int, int, int, bool]:
    """(encoding, ordered pairs of equal signs, changes of kind, whether it looks random)."""
    code = next(i for i, signs in enumerate(ENCODINGS) if set(token) <= set(signs))
    signs, n = ENCODINGS[code], len(token)
    place = np.array([signs.index(c) for c in token])
    times = np.bincount(place)
    repeats = int((times * (times - 1)).sum())
    changes = int(np.count_nonzero(np.diff(KIND_OF_SIGN[list(token.encode())])))
    share, rate = 1 / len(signs), change_rate(signs)
    uniform = (repeats - n * (n - 1) * share) / math.sqrt(2 * n * (n - 1) * share * (1 - share))
    runs = (changes - (n - 1) * rate) / math.sqrt((n - 1) * rate * (1 - rate)) if rate else 0.0
    varied = min(np.ptp(place[1:]), np.ptp(place[:-1])) > 0
    serial = np.corrcoef(place[1:], place[:-1])[0, 1] * math.sqrt(n) if varied else FAR
    return code, repeats, changes, bool(uniform < FAR and abs(runs) < FAR and abs(serial) < FAR)


def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known secrets and tested tokens of each text; once per piece, how often each byte and
    each pair of kinds of neighbours occurs."""
    for piece in pieces(batches):
        known, tokens = [], []
        for text in piece["text"].to_pylist():
            spans = known_spans(text or "")
            known.append(spans)
            tokens.append([(m.start(), m.end(), *examine(m[0])) for m in TOKEN.finditer(text or "")
                           if all(end <= m.start() or start >= m.end() for start, _, end in spans)])
        raw, _ = utf8(piece["text"])
        kind = KIND_OF_SIGN[raw]
        signs = [*np.bincount(raw, minlength=256), *np.bincount(kind[:-1] * 5 + kind[1:], minlength=25)]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), records(known, _SPANS), records(tokens, _TOKENS),
             pa.array([signs] + [None] * (piece.num_rows - 1), pa.list_(pa.int64()))],
            names=[piece.schema.names[0], "known", "tokens", "signs"])


def records(rows: list[list[tuple]], kind: pa.ListType) -> pa.Array:
    names = [f.name for f in kind.value_type]
    return pa.array([[dict(zip(names, r)) for r in row] for row in rows], kind)


def surprise(counts: np.ndarray) -> str:
    """SQL for how unlikely ordinary text is to look as random as a token ``t``, in nats.

    ``counts`` describes ordinary text. Equal signs would be more frequent there, changes of
    kind rarer; the stronger of both signs counts, halved for having had two chances.
    """
    shares = [(q := counts[list(signs.encode())] + 1.0) / q.sum() for signs in ENCODINGS]
    neighbours = counts[256:].reshape(5, 5)[1:, 1:]
    rate = (neighbours.sum() - np.trace(neighbours) + 1) / (neighbours.sum() + 2)
    power = lambda k: f"array({', '.join(f'{(q ** k).sum()}D' for q in shares)})[t.code]"
    n, two, three, often = "(t.end - t.start)", power(2), power(3), "(t.changes / (t.end - t.start - 1))"
    spread = f"(2 * {n} * ({n} - 1) * ({two} + 2 * ({n} - 2) * {three} - (2 * {n} - 3) * {two} * {two}))"
    fewer = f"greatest(0D, {n} * ({n} - 1) * {two} - t.repeats)"
    part = lambda share, usual: f"if({share} > 0, {share} * ln({share} / {usual}D), 0D)"
    more = f"if({often} > {rate}D, ({n} - 1) * ({part(often, rate)} + {part(f'(1 - {often})', 1 - rate)}), 0D)"
    return f"greatest({fewer} * {fewer} / (2 * greatest({spread}, 1e-9D)), {more}) - ln(2)"


def limits(bins: Iterable[tuple[int, int, int]], false_share: float) -> list[int]:
    """Per class of length the lowest bin of surprise to report, after Benjamini and Hochberg."""
    lowest = [1 << 30] * (len(LENGTHS) + 1)
    for size in range(len(lowest)):
        own = sorted(((b, n) for s, b, n in bins if s == size), reverse=True)
        tested, reported = sum(n for _, n in own), 0
        for b, n in own:
            reported += n
            if math.exp(-b / BINS_A_NAT) * tested <= false_share * reported:
                lowest[size] = b
    return lowest


def find_secrets(docs: DataFrame, key: str = "doc_id", false_share: float = FALSE_SHARE) -> DataFrame:
    """(key, known, spans): secrets of each text in order, as (start, kind, end) in code points.

    ``kind`` is a place in ``KINDS``; ``known`` leaves out the random tokens. Texts that are
    null or empty have none. Repeated rows are searched each; an empty table gives an empty
    result. Columns other than ``key`` and ``text`` are ignored.
    """
    kind_of_key = docs.schema[key].dataType.simpleString()
    scanned = store(docs.select(key, "text").mapInArrow(scan, f"`{key}` {kind_of_key}, {SCAN}"))
    counts = np.zeros(281)
    for place, n in (scanned.where("signs IS NOT NULL").select(F.posexplode("signs").alias("place", "n"))
                     .groupBy("place").agg(F.sum("n")).collect()):  # one row per byte and pair of kinds
        counts[place] = n
    longer = " + ".join(f"int(t.end - t.start >= {n})" for n in LENGTHS)
    judged = scanned.withColumn("tokens", F.expr(
        f"transform(tokens, t -> struct(t.start, 3 AS kind, t.end, t.random, {longer} AS size, "
        f"int(floor(greatest(0D, least(700D, {surprise(counts)})) * {BINS_A_NAT})) AS bin))"))
    bins = judged.select(F.explode("tokens").alias("t")).groupBy("t.size", "t.bin").count().collect()
    lowest = ", ".join(str(b) for b in limits([tuple(r) for r in bins], false_share))
    random = F.expr(f"transform(filter(tokens, t -> t.random AND t.bin >= array({lowest})[t.size]), "
                    "t -> struct(t.start, t.kind, t.end))")
    return judged.select(key, "known", F.array_sort(F.concat("known", random)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, with counts and a digest of those that known patterns match."""
    count = lambda kind: F.expr(f"bigint(size(filter(known, s -> s.kind = {KINDS.index(kind)})))").alias(f"n_{kind}")
    return find_secrets(read(spark, data_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
