"""Counting how often two passengers share a flight, when pairs far outnumber legs.

Pairs are never moved one by one. Each passenger of a flight is sent once with the
ids of those listed before, and all rows of a passenger meet in one partition, where
the ids are counted a few thousand rows at a time. A flight lists the passengers with
most legs first, so a pair is counted at the one who flies less: a passenger found on
very many flights, such as a placeholder for unknown ones, is no hot key.

The passengers of one flight are held in memory together, their pairs are not.

Pairs can be counted separately for each part of the travel, such as a year. A pair's
part on a flight is that of the leg of the one with the higher id.

Full flights have far more pairs of passengers than passengers have pairs of flights.
Pairs above a number are then found the other way round: each flight is sent its
passengers with the flights that they took later (by flight id), and those who share one
of these meet. At a pair's first common flight all its flights are counted. Passengers
with most legs have too many flights for this and are counted as above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE = 1 << 21  # pairs made at a time
_LIST = 256  # companions in one row
_OFTEN = 1000  # passengers with most legs, listed first
_NO_PART = -(1 << 63)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _pieces(many: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that make about ``_PIECE`` pairs each, given how many a row makes."""
    ends = np.cumsum(many)
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(_PIECE, ends[-1], _PIECE)), len(many)])
    return zip(cuts, cuts[1:])


def _each(rows: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row ``many`` times, and the number of each time from 0."""
    repeated = np.repeat(rows, many)
    return repeated, np.arange(len(repeated)) - np.repeat(np.cumsum(many) - many, many)


def _whole_flights(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Flight ids, passenger ids and parts, if any, sorted by flight, with no flight in
    two pieces."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1])
            yield rows[:, :cut]
            rest = rows[:, cut:]
    if rest is not None:
        yield rest


def _binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """32-bit numbers cut at ``bounds``."""
    buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _list_companions(repeats: bool, often: np.ndarray | None = None,
                     only: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each passenger with those listed before on a flight; if ``often`` is given,
    all others also list those after. If ``only`` is given, the passengers listed
    first, no others are companions."""
    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flights, passengers, *parts in _whole_flights(batches):
            if not len(flights):
                continue
            seats = np.flatnonzero(_changes(flights, passengers, *parts))
            copies = np.diff(seats, append=len(flights)) if repeats else np.ones(len(seats), dtype=np.int64)
            flights, passengers, *parts = (c[seats] for c in (flights, passengers, *parts))
            first = np.searchsorted(flights, flights)
            listed = np.arange(len(seats)) - first
            if often is not None:
                listed = np.where(np.isin(passengers, often), listed, np.searchsorted(flights, flights, "right") - first - 1)
            if only is not None:
                before = np.append(0, np.cumsum(np.isin(passengers, only)))
                listed = before[:-1] - before[first]
            for start, stop in _pieces(listed):
                seat, nth = _each(np.arange(start, stop), listed[start:stop])
                if not len(seat):
                    continue
                other = first[seat] + nth
                other += other >= seat
                pair_parts = []
                if parts:
                    part = parts[0][np.where(passengers[seat] > passengers[other], seat, other)]
                    counts = (part != _NO_PART) & (passengers[seat] != passengers[other])
                    seat, other, pair_parts = seat[counts], other[counts], [part[counts]]
                    if not len(seat):
                        continue
                alike = [copies[seat] * copies[other], *pair_parts]
                if any(c.min() != c.max() for c in alike):
                    order = np.lexsort((*alike, seat))
                    seat, other, *alike = (c[order] for c in (seat, other, *alike))
                rows = np.flatnonzero(_changes(seat, *alike) | (np.arange(len(seat)) % _LIST == 0))
                bounds, ids = np.append(rows, len(seat)), passengers[other].view("<u4")
                # The upper halves of ids are mostly alike and shrink to nothing when moved.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passengers[seat[rows]]), _binary(ids[::2], bounds), _binary(ids[1::2], bounds), *[pa.array(c[rows]) for c in alike]],
                    ["passenger_id", "lower", "upper", "times", *["part"][:len(parts)]])
    return list_all


def _numbers(lower: pa.Array, upper: pa.Array) -> np.ndarray:
    """The 64-bit numbers whose halves ``_binary`` holds, row after row."""
    halves = []
    for half in (lower, upper):
        ends = np.frombuffer(half.buffers()[1], np.int32)[half.offset:half.offset + len(half) + 1] // 4
        halves.append(np.frombuffer(half.buffers()[2] or b"", "<u4")[ends[0]:ends[-1]])
    return np.stack(halves, axis=1).view("<i8").ravel()


def _add_up(passengers: np.ndarray, others: np.ndarray, times: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    """One column for each different pair, with its sum, from pairs sorted by passenger
    and part."""
    place = np.cumsum(_changes(passengers, *parts)) - 1
    least, most = int(others.min()), int(others.max())
    if (most - least + 1) * (int(place[-1]) + 1) < 1 << 63:
        pairs = place * (most - least + 1) + (others - least)
    else:
        different, number = np.unique(others, return_inverse=True)
        pairs = place * len(different) + number
    order = np.argsort(pairs)
    starts = np.flatnonzero(_changes(pairs[order]))
    first = order[starts]
    return np.stack([passengers[first], others[first], np.add.reduceat(times[order], starts), *[p[first] for p in parts]])


def _count_companions(found: Callable[[np.ndarray], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls ``found`` with all counted companions of some passengers at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last passenger's sums so far
        for batch in batches:
            if not batch.num_rows:
                continue
            passengers, lower, upper, *alike = batch.columns
            many = pc.binary_length(lower).to_numpy() // 4
            new = np.stack([np.repeat(passengers.to_numpy(), many), _numbers(lower, upper), *[np.repeat(c.to_numpy(), many) for c in alike]])
            pairs = _add_up(*(new if rest is None else np.concatenate([rest, new], axis=1)))
            cut = np.searchsorted(pairs[0], pairs[0, -1])
            yield found(pairs[:, :cut])
            rest = pairs[:, cut:]
        if rest is not None:
            yield found(rest)
    return count


def _counted_above(more_than: int) -> Callable[[np.ndarray], pa.RecordBatch]:
    def found(pairs: np.ndarray) -> pa.RecordBatch:
        one, other, *counted = pairs[:, pairs[2] > more_than]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (np.minimum(one, other), np.maximum(one, other), *counted)],
                                          ["passenger_1", "passenger_2", "n_flights_together", "part"][:len(pairs)])
    return found


def _both_ways(pairs: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Adds the rows of passengers in ``often``, who don't list the others; best
    companions first."""
    rows = np.concatenate([pairs, pairs[[1, 0, 2]][:, np.isin(pairs[1], often)]], axis=1)
    return rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]


def _seats(legs: DataFrame, part: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Who sat on which flight, in which part if given, and the passengers with most legs."""
    parts = [] if part is None else [F.coalesce(part.cast("long"), F.lit(_NO_PART)).alias("part")]
    seats = legs.where("flight_id is not null and passenger_id is not null").select(
        F.col("flight_id").cast("long").alias("flight_id"), F.col("passenger_id").cast("long").alias("passenger_id"), *parts)
    return seats, seats.groupBy("passenger_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "passenger_id").limit(_OFTEN)


def _met(seats: DataFrame, often: DataFrame, list_companions: Callable) -> DataFrame:
    parts = [c for c in seats.columns if c == "part"]
    listed = (seats.join(F.broadcast(often), "passenger_id", "left").repartition("flight_id")
              .sortWithinPartitions("flight_id", F.desc("n"), "passenger_id", *parts).select("flight_id", "passenger_id", *parts))
    met = listed.mapInArrow(list_companions, ", ".join(["passenger_id long, lower binary, upper binary, times long", *[f"{p} long" for p in parts]]))
    return met.repartition("passenger_id").sortWithinPartitions("passenger_id", *parts)


def _list_later_flights(repeats: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each passenger's flights with the later ones, a flight as often as they are listed
    on it, and the flight before (the first has itself)."""
    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passengers, flights in _whole_flights(batches):
            if not len(flights):
                continue
            seats = np.flatnonzero(_changes(passengers, flights))
            if not repeats:
                passengers, flights, seats = passengers[seats], flights[seats], np.arange(len(seats))
            copies = np.diff(seats, append=len(flights))
            later = np.searchsorted(passengers, passengers[seats], "right") - seats - copies
            before = np.where(_changes(passengers[seats]), flights[seats], flights[seats - 1])
            for start, stop in _pieces(later):
                rows = slice(start, stop)
                following, nth = _each((seats + copies)[rows], later[rows])
                ids, bounds = flights[following + nth].view("<u4"), np.append(0, np.cumsum(later[rows]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[rows]) for c in (flights[seats], passengers[seats], copies, before)]
                    + [_binary(ids[::2], bounds), _binary(ids[1::2], bounds)],
                    ["flight_id", "passenger_id", "copies", "before", "lower", "upper"])
    return list_all


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by flight, the first column, with no flight in two batches."""
    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        flights = batch.column(0).to_numpy()
        cut = int(np.searchsorted(flights, flights[-1]))
        if cut:
            yield joined([*rest, batch.slice(0, cut)])
            rest = []
        elif rest and rest[-1].column(0)[-1].as_py() != flights[0]:
            yield joined(rest)
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield joined(rest)


def _meet_again(more_than: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs on a flight who share more than ``more_than`` seats on it and later flights.
    Those with the same flight before are left out, as they have met there."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_lists(batches):
            flights, passengers, copies, before = (c.to_numpy() for c in batch.columns[:4])
            n, many = len(flights), pc.binary_length(batch.column(4)).to_numpy() // 4
            row, later = np.repeat(np.arange(n), many), _numbers(*batch.columns[4:])
            # Equal flights have equal keys, which end in the entry's place; the few others that do are told apart below.
            bits = np.uint64(len(row).bit_length())
            key = later.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + flights[row].view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
            key = np.sort((key >> bits << bits) | np.arange(len(row), dtype=np.uint64))
            order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            starts = np.flatnonzero(_changes(key >> bits)) if len(key) else np.empty(0, dtype=np.int64)
            lengths = np.diff(starts, append=len(key))
            place, following = np.empty_like(order), np.empty_like(order)
            place[order] = np.arange(len(key))
            following[order] = np.repeat(starts + lengths, lengths) - np.arange(len(key)) - 1
            # Rows with most copies come first on a flight: the next ones may do with this flight alone.
            most, flight = int(copies.max()), np.cumsum(_changes(flights)) - 1
            enough = np.searchsorted(flight * (most + 1) + most - copies, flight * (most + 1) + most - more_than // copies - 1, "right")
            enough = np.maximum(enough - np.arange(n) - 1, 0)
            first = np.append(0, np.cumsum(many))
            for start, stop in _pieces(np.bincount(row, following, n).astype(np.int64) + enough):
                entries = slice(first[start], first[stop])
                one, nth = _each(np.arange(entries.start, entries.stop), following[entries])
                other = order[place[one] + 1 + nth]
                same = (later[one] == later[other]) & (flights[row[one]] == flights[row[other]]) & (row[one] != row[other])
                alone, nth = _each(np.arange(start, stop), enough[start:stop])
                pairs, number = np.unique(np.concatenate([row[one[same]] * n + row[other[same]], alone * n + alone + 1 + nth]), return_inverse=True)
                a, b = pairs // n, pairs % n
                times = np.bincount(number[:np.count_nonzero(same)], minlength=len(pairs)) + copies[a] * copies[b]
                found = (times > more_than) & ((before[a] != before[b]) | (before[a] == flights[a]))
                a, b = passengers[a[found]], passengers[b[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.minimum(a, b), np.maximum(a, b), times[found])],
                                                 ["passenger_1", "passenger_2", "n_flights_together"])
    return meet


def _pairs_by_flights(seats: DataFrame, most: DataFrame, more_than: int, repeats: bool) -> DataFrame:
    """Pairs above ``more_than`` by comparing flights, those with one of ``most`` by
    listing companions."""
    schema = "passenger_1 long, passenger_2 long, n_flights_together long"
    often = np.array([r["passenger_id"] for r in most.collect()], dtype=np.int64)
    with_often = _met(seats, most, _list_companions(repeats, only=often)).mapInArrow(_count_companions(_counted_above(more_than)), schema)
    taken = (seats.join(F.broadcast(most), "passenger_id", "left_anti").select("passenger_id", "flight_id")
             .repartition("passenger_id").sortWithinPartitions("passenger_id", "flight_id"))
    lists = taken.mapInArrow(_list_later_flights(repeats), "flight_id long, passenger_id long, copies long, before long, lower binary, upper binary")
    met = lists.repartition("flight_id").sortWithinPartitions("flight_id", F.desc("copies")).mapInArrow(_meet_again(more_than), schema)
    return with_often.unionByName(met.groupBy("passenger_1", "passenger_2").agg(F.max("n_flights_together").alias("n_flights_together")))


def _has_full_flights(seats: DataFrame, most: DataFrame) -> bool:
    """Whether flights have more pairs of passengers than passengers, but for ``most``,
    have pairs of flights."""
    def pairs(rows: DataFrame) -> DataFrame:
        return rows.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1)).alias("pairs"))

    of_passengers = pairs(seats.groupBy("flight_id").agg(F.count("*").alias("n")))
    of_flights = pairs(seats.groupBy("passenger_id").agg(F.count("*").alias("n")))
    passengers, flights, often = (r["pairs"] or 0 for r in of_passengers.union(of_flights).union(pairs(most)).collect())
    return passengers > flights - often


def count_pairs(legs: DataFrame, more_than: int = 0, repeats: bool = True, part: Column | None = None,
                flights: DataFrame | None = None) -> DataFrame:
    """Pairs (passenger_1 < passenger_2) and their n_flights_together, if above
    ``more_than``. With ``repeats``, a passenger listed twice on a flight counts twice.
    With ``part``, a whole number for each leg, pairs are counted in each part, which is
    returned too; null is no part. With ``flights``, only the flight ids in it count."""
    schema = "passenger_1 long, passenger_2 long, n_flights_together long" + ("" if part is None else ", part long")
    seats, often = _seats(legs, part)
    if more_than > 0 and part is None and flights is None:
        most = legs.sparkSession.createDataFrame(often.collect(), often.schema)
        if _has_full_flights(seats, most):
            return _pairs_by_flights(seats, most, more_than, repeats)
        often = most
    if flights is not None:
        seats = seats.join(flights, "flight_id", "left_semi")
    return _met(seats, often, _list_companions(repeats)).mapInArrow(_count_companions(_counted_above(more_than)), schema)


def _per_passenger(legs: DataFrame, found: Callable[[np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``found`` makes of rows (passenger, companion, flights together), sorted
    by passenger, best companions first. A passenger's rows come at once, except for
    those with most legs, whose results are to be merged. Their ids, at most 1000,
    reach the driver."""
    seats, most = _seats(legs)
    rows = most.collect()
    often = np.array(sorted(r["passenger_id"] for r in rows), dtype=np.int64)
    most = legs.sparkSession.createDataFrame(rows, "passenger_id long, n long")
    return _met(seats, most, _list_companions(True, often)).mapInArrow(
        _count_companions(lambda pairs: found(_both_ways(pairs, often))), schema)


def best_companions(legs: DataFrame, k: int) -> DataFrame:
    """Rows (passenger_id, companion_id, n_flights_together) with at least the ``k``
    best companions of each passenger, and few others."""
    def found(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(_changes(rows[0])) if rows.size else np.empty(0, dtype=np.int64)
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, rank < k]], ["passenger_id", "companion_id", "n_flights_together"])

    return _per_passenger(legs, found, "passenger_id long, companion_id long, n_flights_together long")


def count_companions(legs: DataFrame) -> DataFrame:
    """Each passenger's number of different companions: (passenger_id, n_companions)."""
    def found(rows: np.ndarray) -> pa.RecordBatch:
        passengers, n = np.unique(rows[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(passengers), pa.array(n)], ["passenger_id", "n_companions"])

    return (_per_passenger(legs, found, "passenger_id long, n_companions long")
            .groupBy("passenger_id").agg(F.sum("n_companions").alias("n_companions")))


def count_pairs_per_route_month(legs: DataFrame, route: Column, day: Column) -> DataFrame:
    """Rows (route, month, n_pairs, n_repeat_pairs): different pairs on a route in a month
    (from January 1970 as 0), and how many of them had by then met on the route on
    two or more days. ``route`` is a whole number from 0 below 2 ** 31, ``day`` a date;
    if one is null, the leg is on no route."""
    def found(pairs: np.ndarray) -> pa.RecordBatch:
        routes, days = pairs[3] >> 32, (pairs[3] & 0xFFFFFFFF) - (1 << 31)
        order = np.lexsort((days, routes, pairs[1], pairs[0]))
        one, other, routes, days = (c[order] for c in (pairs[0], pairs[1], routes, days))
        months = days.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)
        met = _changes(one, other, routes) if len(days) else np.empty(0, dtype=bool)
        last = np.flatnonzero(np.append((met | _changes(months))[1:], True)) if len(days) else np.empty(0, dtype=np.int64)
        repeats = days[last] > days[np.flatnonzero(met)][np.cumsum(met)[last] - 1]
        keys, number = np.unique(np.stack([routes[last], months[last]]), axis=1, return_inverse=True)
        number = number.ravel()
        counts = [np.bincount(number, minlength=keys.shape[1]), np.bincount(number[repeats], minlength=keys.shape[1])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*keys, *counts)], ["route", "month", "n_pairs", "n_repeat_pairs"])

    part = F.shiftleft(route.cast("long"), 32) + F.unix_date(day).cast("long") + (1 << 31)
    seats, often = _seats(legs, part)
    rows = _met(seats, often, _list_companions(False)).mapInArrow(_count_companions(found), "route long, month long, n_pairs long, n_repeat_pairs long")
    return rows.groupBy("route", "month").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("n_repeat_pairs").alias("n_repeat_pairs"))
