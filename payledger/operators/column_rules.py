"""Unwritten rules of a table: columns that determine another in nearly all rows.

How many rows break a rule is the number to remove until rows that agree in its
determinant agree in its dependent too.  Parts of the rows can't break it more
often, all together, than the whole table does.  So counting within parts rules
out nearly every candidate, without error and without moving rows per candidate.
Only for the rest are groups counted over the whole table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_AGREEING = 0.10  # share of rows that agree with another in a determinant
MOST_BREAKING = 0.02  # share of rows that may break a rule
PILOT = 8  # one row in so many is looked at first
PART_ROWS = 1 << 17  # rows that a task counts at once

Candidate = tuple[tuple[int, ...], int]


def coded(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``codes``: a hash of each column's value, null being a value."""
    return rows.select(F.col(key).alias("key"), F.array(*[F.xxhash64(c) for c in rows.columns]).alias("codes"))


def _sides(candidates: list[Candidate]) -> Column:
    """For a row, each candidate's number with hashes of its determinant and its dependent."""
    plan = F.array(*[F.struct(F.lit(i).alias("rule"), F.array(*map(F.lit, left)).alias("left"), F.lit(right).alias("right"))
                     for i, (left, right) in enumerate(candidates)])
    return F.transform(plan, lambda c: F.struct(
        c["rule"].alias("rule"), F.xxhash64(F.transform(c["left"], lambda i: F.get("codes", i))).alias("left"), F.get("codes", c["right"]).alias("right")))


def agreeing_rows(codes: DataFrame, sets: list[tuple[int, ...]]) -> list[tuple[int, int]]:
    """For each set of columns, how many rows agree with another, and how many at most with each other."""
    counted = codes.select(F.explode(_sides([(s, 0) for s in sets])).alias("s")).groupBy("s.rule", "s.left").count()
    found = counted.groupBy("rule").agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("agreeing"), F.max("count").alias("most"))
    by_set = {r["rule"]: (r["agreeing"], r["most"]) for r in found.collect()}
    return [by_set.get(i, (0, 0)) for i in range(len(sets))]


def breaking_rows(codes: DataFrame, candidates: list[Candidate], at_once: int = 400) -> dict[Candidate, int]:
    """How many rows break each candidate; one number per candidate comes back."""
    found = {}
    for start in range(0, len(candidates), at_once):
        part = candidates[start : start + at_once]
        pairs = codes.select(F.explode(_sides(part)).alias("s")).groupBy("s.rule", "s.left", "s.right").count()
        groups = pairs.groupBy("rule", "left").agg((F.sum("count") - F.max("count")).alias("breaking"))
        found |= {part[r["rule"]]: r["breaking"] for r in groups.groupBy("rule").agg(F.sum("breaking").alias("breaking")).collect()}
    return found


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The codes of ``PART_ROWS`` or more rows at a time, a column in each row of the matrix."""
    held, n = [], 0
    for batch in batches:
        held.append(batch.column("codes").flatten().to_numpy().reshape(-1, width))
        n += batch.num_rows
        if n >= PART_ROWS:
            yield np.concatenate(held).T
            held, n = [], 0
    if n:
        yield np.concatenate(held).T


def _run_lengths(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and how long they are."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return starts, np.diff(starts, append=len(ordered))


def counted_in_parts(codes: DataFrame, candidates: list[Candidate], near: int | None = None) -> tuple[dict[Candidate, int], dict[tuple[int, ...], tuple[int, int]]]:
    """How many rows break each candidate at least, and how many agree in each determinant at least and at most.

    With ``near``, a column of all determinants, rows that agree in it are brought
    together.  Then only those at the ends of a part may agree with rows elsewhere.
    A value that most rows share is spread over several parts.
    """
    used = sorted({c for left, right in candidates for c in (*left, right)})
    place = {c: i for i, c in enumerate(used)}
    rights = defaultdict(list)
    for left, right in candidates:
        rights[left].append(right)
    size = len(candidates) + 2 * len(rights)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in _parts(batches, len(used)):
            n, found = part.shape[1], []
            # Small numbers in place of hashes: three of them fit one integer.
            small = [np.unique(column, return_inverse=True)[1].astype(np.int64) for column in part]
            ends = np.isin(small[place[near]], small[place[near]][[0, -1]]) if near is not None else np.ones(n, bool)
            for left, dependents in rights.items():
                group = small[place[left[0]]]
                for c in left[1:]:
                    group = group * n + small[place[c]]
                order = np.argsort(group)
                starts, lengths = _run_lengths(group[order])
                alone = np.repeat(lengths == 1, lengths)
                found += [n - alone.sum(), n - (alone & ~ends[order]).sum()]
                group = np.repeat(np.arange(len(starts)), lengths)
                for right in dependents:
                    both = np.sort(group * n + small[place[right]][order])
                    first, same = _run_lengths(both)
                    found.append(n - np.maximum.reduceat(same, np.searchsorted(first, starts)).sum())
            total += found
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["counts"])

    rows = codes.select("key", F.array(*[F.get("codes", F.lit(c)) for c in used]).alias("codes"))
    if near is not None:
        value = F.get("codes", F.lit(place[near]))
        rows = rows.repartitionByRange(value, "key").sortWithinPartitions(value)
    # One row of counts per partition.
    total = sum((np.array(r["counts"]) for r in rows.select("codes").mapInArrow(counted, "counts array<long>").toLocalIterator()), np.zeros(size, np.int64)).tolist()
    breaking, agreeing = {}, {}
    for left, dependents in rights.items():
        agreeing[left] = (total.pop(0), total.pop(0))
        for right in dependents:
            breaking[left, right] = total.pop(0)
    return breaking, agreeing


def column_rules(codes: DataFrame) -> dict[Candidate, int]:
    """The smallest rules with one or two columns as determinant, and how many rows break each.

    Left out are rules whose dependent has one value in nearly all rows, or
    follows from one column of two.  Sets that hold a set without enough
    agreeing rows have even fewer, so they aren't counted.
    """
    n, width = codes.count(), codes.select(F.size("codes")).first()
    columns = range(width[0] if width else 0)
    alone = agreeing_rows(codes, [(c,) for c in columns])
    varied = [c for c in columns if n - alone[c][1] > MOST_BREAKING * n]
    usable = [c for c in columns if alone[c][0] >= LEAST_AGREEING * n]
    pilot = codes.where(F.pmod(F.xxhash64("key"), F.lit(PILOT)) == 0)

    def few(breaking: dict[Candidate, int]) -> dict[Candidate, int]:
        return {c: broken for c, broken in breaking.items() if broken <= MOST_BREAKING * n}

    def holding(candidates: list[Candidate]) -> dict[Candidate, int]:
        by_column = defaultdict(list)
        for left, right in few(counted_in_parts(pilot, candidates)[0]) if candidates else ():
            # The column whose commonest value is rarest brings the smallest groups together.
            # Where most rows share a value, they are together in any order.
            near = min(left, key=lambda c: alone[c][1])
            by_column[near if 2 * alone[near][1] <= n else None].append((left, right))
        hopeful, agreeing = [], {}
        for near, part in by_column.items():
            breaking, found = counted_in_parts(codes, part, near)
            hopeful += few(breaking)
            agreeing |= found
        hopeful = [c for c in hopeful if agreeing[c[0]][1] >= LEAST_AGREEING * n]
        open_sets = sorted({left for left, _ in hopeful if agreeing[left][0] < LEAST_AGREEING * n})
        scarce = {s for s, (rows, _) in zip(open_sets, agreeing_rows(codes, open_sets)) if rows < LEAST_AGREEING * n} if open_sets else set()
        return few(breaking_rows(codes, [c for c in hopeful if c[0] not in scarce]))

    rules = holding([((c,), x) for c in usable for x in varied if x != c])
    pairs = [p for p in combinations(usable, 2) if all(alone[c][1] < n for c in p)]
    return rules | holding([(p, x) for p in pairs for x in varied if x not in p and not any(((c,), x) in rules for c in p)])


def rows_that_break(codes: DataFrame, rules: list[Candidate]) -> DataFrame:
    """``key, rule``: the rows to remove for each rule, by its place in ``rules``.

    Of the rows that agree in the determinant those with the commonest value stay.
    """
    sides = codes.select("key", F.explode(_sides(rules)).alias("s")).select("key", "s.*")
    counted = sides.groupBy("rule", "left", "right").count()
    common = counted.groupBy("rule", "left").agg(F.max_by("right", F.struct("count", "right")).alias("common"))
    return sides.join(common, ["rule", "left"]).where(F.col("right") != F.col("common")).select("key", "rule")
