"""Exact percentiles without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a high-cardinality column at scale, and
``percentile_approx`` is not exact.  This operator finds the exact order
statistics by refinement:

1. One pass computes, per column, the row count, an approximate distinct count
   and a grid of approximate percentiles (a small sketch per task, merged).
2. For every wanted rank, the two grid points around it (with a margin larger
   than the sketch's rank error) bound a bracket.  The next pass counts, per
   bracket, the values below it and inside it, which checks the bracket and
   gives the exact rank offset; it also sketches the values inside, so a
   bracket that is still large is narrowed again.  Each round shrinks a
   bracket by roughly the grid size, so even 10^12 values need a few rounds.
3. Once a bracket holds few distinct values, its (value, count) pairs are
   collected - a bounded amount, however large the column and however many
   rows share one value - and the rank is read off exactly.

Every pass is one global aggregation over the table itself, with a few
conditional aggregates per open bracket; each task reduces its rows to one
small partial row, so there is no shuffle of the data and no task holds more
than its own split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    name: str
    rank: int                # 0-based rank in the ascending order of the column's non-null values
    lo: float = 0.0          # current bracket
    hi: float = 0.0
    open: bool = False       # whether values equal to lo or hi are outside
    below: int = 0           # exact number of values below the bracket
    inside: int = 0          # exact number of values in it
    distinct: int = 0        # approximate distinct values in it
    edges: list = field(default_factory=list)
    margin: int = 1
    value: float | None = None


def _value(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("double")


def _between(v: Column, lo: float, hi: float, open: bool = False) -> Column:
    return (v > F.lit(lo)) & (v < F.lit(hi)) if open else (v >= F.lit(lo)) & (v <= F.lit(hi))


def _propose(t: _Target, grid: int) -> tuple[float, float]:
    """A narrower bracket around the target rank from the current sketch grid."""
    if not t.edges or t.inside <= 1:
        return t.lo, t.hi
    position = (t.rank - t.below) / t.inside * grid
    i_lo = math.floor(position) - t.margin
    i_hi = math.ceil(position) + t.margin
    lo = t.lo if i_lo <= 0 else t.edges[min(i_lo, grid)]
    hi = t.hi if i_hi >= grid else t.edges[max(i_hi, 0)]
    # The grid may still hold the ends of an earlier bracket, whose values are counted as below or above this one.
    return max(lo, t.lo), min(hi, t.hi)


def _grid(grid: int) -> Column:
    """The percentages 0, 1/grid, ..., 1 as one array literal, parsed once by Spark
    (a Python list would cost one call to the JVM per element)."""
    return F.expr("array(" + ", ".join(f"{i / grid!r}D" for i in range(grid + 1)) + ")")


def _first_round(df: DataFrame, columns: list[str], fractions: Column, accuracy: int) -> dict:
    """Per column: count, approximate distinct count, min, max, sketch grid, mean and sample deviation."""
    aggs = []
    for i, c in enumerate(columns):
        v = _value(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.approx_count_distinct(v).alias(f"d{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.percentile_approx(v, fractions, accuracy).alias(f"e{i}"),
                 F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}")]
    row = df.agg(*aggs).first()
    return {c: {"n": row[f"n{i}"], "d": row[f"d{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"],
                "edges": row[f"e{i}"], "mean": row[f"mean{i}"], "stddev": row[f"sd{i}"]}
            for i, c in enumerate(columns)}


def _settle(t: _Target, lo: float, hi: float, below: int, inside: int, at_lo: int, at_hi: int) -> None:
    """Take over a bracket: its ends answer the ranks that fall on them and are left out otherwise, so every round
    shrinks it, also when many rows share an end's value."""
    if t.rank < below + at_lo:
        t.value = lo
    elif t.rank >= below + inside - at_hi:
        t.value = hi
    else:
        t.lo, t.hi, t.open = lo, hi, True
        t.below, t.inside = below + at_lo, inside - at_lo - at_hi


def _refine(df: DataFrame, targets: list[_Target], fractions: Column, grid: int, accuracy: int,
            collect_limit: int) -> None:
    while True:
        open_targets = [t for t in targets if t.value is None and t.distinct * 2 > collect_limit and t.lo != t.hi]
        if not open_targets:
            break
        # Ranks whose current and proposed brackets coincide share their aggregates.
        plans: dict[tuple, int] = {}
        proposal = {}
        for t in open_targets:
            nlo, nhi = _propose(t, grid)
            proposal[id(t)] = (nlo, nhi)
            plans.setdefault((t.name, t.lo, t.hi, t.open, nlo, nhi), len(plans))
        aggs = []
        for (name, lo, hi, open, nlo, nhi), j in plans.items():
            v = _value(df, name)
            inside = _between(v, lo, hi, open)
            inside_new = inside & _between(v, nlo, nhi)
            aggs += [F.count_if(inside & (v < F.lit(nlo))).alias(f"lt{j}"),
                     F.count_if(inside_new).alias(f"m{j}"), F.count_if(inside & (v == F.lit(nlo))).alias(f"a{j}"),
                     F.count_if(inside & (v == F.lit(nhi))).alias(f"b{j}"),
                     F.approx_count_distinct(F.when(inside_new, v)).alias(f"d{j}"),
                     F.percentile_approx(F.when(inside_new, v), fractions, accuracy).alias(f"e{j}")]
        row = df.agg(*aggs).first()
        for t in open_targets:
            nlo, nhi = proposal[id(t)]
            j = plans[(t.name, t.lo, t.hi, t.open, nlo, nhi)]
            below = t.below + row[f"lt{j}"]
            if below <= t.rank < below + row[f"m{j}"]:
                _settle(t, nlo, nhi, below, row[f"m{j}"], row[f"a{j}"], row[f"b{j}"])
                t.distinct, t.edges, t.margin = row[f"d{j}"], row[f"e{j}"] or [], 1
            else:
                t.margin *= 4  # the sketch missed; widen and try again inside the current bracket
    for t in targets:
        if t.value is None and t.lo == t.hi:
            t.value = t.lo


def _collect(df: DataFrame, targets: list[_Target]) -> None:
    pending = [t for t in targets if t.value is None]
    if not pending:
        return
    brackets = sorted({(t.name, t.lo, t.hi, t.open) for t in pending})
    names = sorted({name for name, *_ in brackets})
    long = df.select([_value(df, c).alias(c) for c in names]).unpivot([], names, "name", "v")
    wanted = None
    for name, lo, hi, open in brackets:
        condition = (F.col("name") == F.lit(name)) & _between(F.col("v"), lo, hi, open)
        wanted = condition if wanted is None else wanted | condition
    pairs: dict[str, list[tuple[float, int]]] = {}
    for row in long.where(wanted).groupBy("name", "v").count().collect():
        pairs.setdefault(row["name"], []).append((row["v"], row["count"]))
    for values in pairs.values():
        values.sort()
    for t in pending:
        seen = t.below
        for v, c in pairs.get(t.name, []):
            if v < t.lo or v > t.hi or (t.open and v in (t.lo, t.hi)):
                continue
            seen += c
            if seen > t.rank:
                t.value = v
                break


def exact_ranks(df: DataFrame, columns: list[str], ranks, *, collect_limit: int = 50_000, grid: int = 1000,
                accuracy: int = 10_000):
    """The value at 0-based ranks of each column's non-null values (as double).

    ``ranks`` maps a column to its wanted ranks, or is a function from a
    column's non-null count to them (so no separate counting pass is needed).
    Returns ``({(column, rank): value}, summary)``, where ``summary[column]``
    holds the count, min, max, mean and sample deviation from the first pass.
    """
    fractions = _grid(grid)
    stats = _first_round(df, columns, fractions, accuracy)
    targets: list[_Target] = []
    for name in columns:
        st = stats[name]
        wanted = ranks(st["n"]) if callable(ranks) else ranks.get(name, [])
        for rank in sorted(set(wanted)):
            if 0 <= rank < st["n"]:
                targets.append(_Target(name, rank, lo=st["min"], hi=st["max"], inside=st["n"], distinct=st["d"],
                                       edges=st["edges"] or []))
    _refine(df, targets, fractions, grid, accuracy, collect_limit)
    _collect(df, targets)
    summary = {c: {k: stats[c][k] for k in ("n", "min", "max", "mean", "stddev")} for c in columns}
    return {(t.name, t.rank): t.value for t in targets}, summary


def exact_percentiles(df: DataFrame, columns: list[str], probabilities: list[float],
                      **options) -> dict[str, list[float | None]]:
    """Percentiles by linear interpolation over each column's non-null values.

    With n values sorted ascending from position 0, percentile p sits at
    position p * (n - 1) and is interpolated between its two neighbours.  A
    column without values gives None.
    """
    return summarize(df, columns, probabilities, **options)[0]


def summarize(df: DataFrame, columns: list[str], probabilities: list[float], **options):
    """``exact_percentiles`` together with each column's count, min, max, mean and sample deviation,
    all from the same passes.  Returns ``(percentiles, summary)``."""
    def wanted(n: int) -> list[int]:
        return [r for p in probabilities for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))] if n else []

    found, summary = exact_ranks(df, columns, wanted, **options)
    result: dict[str, list[float | None]] = {}
    for c in columns:
        n = summary[c]["n"]
        if not n:
            result[c] = [None] * len(probabilities)
            continue
        values = []
        for p in probabilities:
            pos = p * (n - 1)
            lo, hi = found[(c, math.floor(pos))], found[(c, math.ceil(pos))]
            values.append(lo + (pos - math.floor(pos)) * (hi - lo))
        result[c] = values
    return result, summary
