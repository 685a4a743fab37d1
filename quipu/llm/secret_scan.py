r"""Secrets in texts: known shapes, and strings too random to be words.

Everything here is a SQL expression.  Known shapes are found by pattern.  Further candidate strings are runs of one
character class; a window slides over each, the characters that enter and leave it update its counts and its Shannon entropy, and a candidate counts as a secret when any window passes its class's threshold and no allow-list pattern
explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.store import documents

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Known shapes: kind, pattern, the group that must be long enough, its least length.  The last two are whole runs, so
# their pattern asks for the length itself.
SHAPES = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
# Character classes: name, candidate strings, and bits that a window must reach in strings of at least 20, 24 and 32
# characters, which one in a thousand random strings of that class and length misses.  A candidate mixes digits and
# letters, one of the first also small letters and capitals, so words, names and numbers are none.  Wide classes come
# first, as a string counts once.  A candidate is a whole run, so no part of a secret is left over.
CLASSES = (
    ("random_text", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                    r"[A-Za-z0-9+/_-]{20,}+", (3.52, 3.58, 3.78)),
    ("random_small", r"(?<![a-z0-9])(?=[a-z0-9]{20})(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[a-z0-9]{20,}+", (3.24, 3.42, 3.54)),
    ("random_capitals", r"(?<![A-Z0-9])(?=[A-Z0-9]{20})(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[A-Z0-9]{20,}+", (3.24, 3.42, 3.54)),
    ("random_hex", r"(?<![0-9A-F])(?=[0-9A-F]{20})(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{20,}+", (2.67, 2.84, 3.02)),
    ("random_hex", r"(?<![0-9a-f])(?=[0-9a-f]{20})(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{20,}+", (2.67, 2.84, 3.02)))
WINDOW = 20
STRETCH = 400  # windows of a long run that are looked at together, which bounds the memory
# Random strings that are no secrets: UUIDs, and paths and names made of capitalised words and numbers.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
           r"|^(?=.*[A-Z])(?=.*[a-z])(?:[A-Z]?[a-z]{2,}+[0-9]*+[+/_-]*+|[0-9]++[+/_-]++)+$")
PLACEHOLDERS = r"(?i:example|placeholder|changeme|x{4,})"  # these excuse themselves, not what stands beside them

# The matches of a pattern whose group meets a condition, as (start, end, kind, rank) in code points.  Splitting at the
# pattern gives the stretches between matches, so lengths alone give every position; nothing follows the last stretch.
_FOUND = """
if({text} rlike {pattern}, aggregate(
  transform(arrays_zip(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
                       regexp_extract_all({text}, {pattern}, {group})),
            m -> struct(m.`0` as gap, m.`1` as hit, m.`2` as inner)),
  struct(0 as at, cast(array() as array<struct<start:int,end:int,kind:string,rank:int>>) as spans),
  (s, m) -> struct(
    s.at + length(m.gap) + coalesce(length(m.hit), 0) as at,
    if(m.hit is not null and {condition}, array_append(s.spans, named_struct(
      'start', s.at + length(m.gap), 'end', s.at + length(m.gap) + length(m.hit), 'kind', '{kind}', 'rank', {rank})),
      s.spans) as spans),
  s -> s.spans), cast(array() as array<struct<start:int,end:int,kind:string,rank:int>>))"""

# The highest entropy of any window.  {terms}[k] is k * log2(k), and a window's entropy is
# log2(size) - sum(terms of its character counts) / size.  The counts are carried along as a string with one place for
# each ASCII character ('A' for none, 'B' for one and so on).  Each step takes the character that leaves the window off
# its count and adds the one that enters, which changes the terms of these two alone.
_ENTROPY = """
aggregate(
  flatten(transform(sequence(1, length({text})), i -> if(
    i > {window},
    array(struct(substring({text}, i - {window}, 1) as sign, -1 as change, false as whole),
          struct(substring({text}, i, 1) as sign, 1 as change, true as whole)),
    array(struct(substring({text}, i, 1) as sign, 1 as change, i = {window} as whole))))),
  struct(0D as total, 0D as best, repeat('A', 128) as counts),
  (s, c) -> transform(
    array(ascii(substring(s.counts, ascii(c.sign) + 1, 1)) - 65),
    n -> struct(
      s.total + {terms}[n + c.change] - {terms}[n] as total,
      if(c.whole, greatest(s.best, {most} - (s.total + {terms}[n + c.change] - {terms}[n]) / {window}), s.best) as best,
      overlay(s.counts placing chr(65 + n + c.change) from ascii(c.sign) + 1) as counts))[0],
  s -> s.best)"""


def _quoted(pattern: str) -> str:
    escaped = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def window_entropy(text: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy, in bits, of any ``window`` characters of the expression ``text``, all ASCII."""
    terms = ", ".join(f"{k * math.log2(k) if k else 0.0!r}D" for k in range(window + 1))
    return _ENTROPY.format(text=text, window=window, last=window - 1, most=f"{math.log2(window)!r}D",
                           terms=f"array({terms})")


def _found(text: str, kind: str, rank: int, pattern: str, group: int, condition: str) -> str:
    return _FOUND.format(text=text, kind=kind, rank=rank, pattern=_quoted(pattern), group=group, condition=condition)


def _random(hit: str, bits: tuple[float, float, float]) -> str:
    """SQL for whether any stretch of a candidate string, placeholders left out, is too random to be words.

    Stretches share windows' ends.  One shorter than a window has no entropy.
    """
    least = f"case when length(h) >= 32 then {bits[2]}D when length(h) >= 24 then {bits[1]}D else {bits[0]}D end"
    return f"""exists(array(regexp_replace({hit}, {_quoted(PLACEHOLDERS)}, '')), h -> exists(
        transform(sequence(1, greatest(length(h) - {WINDOW - 1}, 1), {STRETCH}), at -> substring(h, at, {STRETCH + WINDOW - 1})),
        part -> length(part) >= {WINDOW} and not part rlike {_quoted(ALLOWED)} and {window_entropy('part')} >= {least}))"""


def scanned(docs: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of the secrets of every text in the column ``into``, by start and then kind.

    An element has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``rank`` (the kind's place in the
    list).  Known shapes come as found, also where different kinds overlap.  A random string is added unless one of them
    holds it whole.  Null and empty texts give an empty array.  A column called ``into`` is replaced, others stay as they are.
    """
    text = "_scanned_text"
    shapes = [_found(text, kind, rank, pattern, group, f"length(m.inner) >= {least}")
              for rank, (kind, pattern, group, least) in enumerate(SHAPES)]
    random = [_found(text, kind, rank, pattern, 0, _random("m.hit", bits))
              for rank, (kind, pattern, bits) in enumerate(CLASSES, len(SHAPES))]
    found = docs.withColumn(text, F.coalesce(F.col(text_column), F.lit(""))).withColumns({
        "_shapes": F.expr(f"concat({', '.join(shapes)})"), "_random": F.expr(f"concat({', '.join(random)})")})
    return found.withColumn(into, F.expr("""array_sort(
        if(size(_random) = 0, _shapes, concat(_shapes, filter(_random, (r, i) ->
            not exists(_shapes, s -> s.start <= r.start and r.end <= s.end)
            and not exists(slice(_random, 1, i), s -> s.start < r.end and r.start < s.end)))),
        (a, b) -> if(a.start != b.start, a.start - b.start, a.rank - b.rank))""")).drop(text, "_shapes", "_random")


def redacted(docs: DataFrame, mark: str = "[secret]", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``mark``; secrets that overlap are replaced together."""
    cut = F.expr(f"""if(size(_secrets) = 0, {text_column}, aggregate(
        _secrets, struct(0 as at, '' as done),
        (s, m) -> struct(greatest(s.at, m.end) as at, concat(
            s.done, substring({text_column}, s.at + 1, greatest(m.start - s.at, 0)),
            if(m.start < s.at, '', {_quoted(mark)})) as done),
        s -> concat(s.done, substring({text_column}, s.at + 1))))""")
    return scanned(docs, text_column, "_secrets").withColumn(text_column, cut).drop("_secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts of each known shape, a digest of their places, and all places."""
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return scanned(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind, *_ in SHAPES],
        F.sha2(F.expr(places(f"filter(secrets, s -> s.rank < {len(SHAPES)})")), 256).alias("base_sha256"),
        F.expr(places("secrets")).alias("spans"))
