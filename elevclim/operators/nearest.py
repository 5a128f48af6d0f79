"""Compare each value of a day with those of the nearest stations that have one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

EARTH_KM = 6371.0

# Stations that are searched at once, and those beyond them in latitude that are tried first.
SEARCHED, TRIED = 256, 128

# More than the rounding error of a product of unit vectors.
ROUNDING = 1e-13


def _half_chord(latitude: np.ndarray, longitude: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """Square of the sine of half the angle between places (radians): grows with the distance."""
    north = np.sin((latitudes - latitude[:, None]) / 2) ** 2
    return north + np.cos(latitude)[:, None] * np.cos(latitudes) * np.sin((longitudes - longitude[:, None]) / 2) ** 2


def nearest(latitude: np.ndarray, longitude: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per place (degrees), the ``count`` nearest others, nearest first and of equally near ones the first,
    and their distances in km.

    Places are taken in order of latitude. Those far to the north and south are left out as soon as they
    cannot be nearer than what was found. Products of unit vectors, which are quick, tell which few places
    can be among the nearest; only the distances of these are worked out and sorted.
    """
    count = min(count, len(latitude) - 1)
    lat, lon = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    order = np.argsort(lat, kind="stable")
    places, km = np.zeros((len(lat), count), np.int64), np.zeros((len(lat), count))
    for first in range(0, len(lat), SEARCHED) if count else ():
        left, tried = order[first : first + SEARCHED], TRIED
        while len(left):
            low, high = max(0, first - tried), min(len(lat), first + SEARCHED + tried)
            others = np.sort(order[low:high])
            if len(others) <= count:
                tried *= 4
                continue
            close = points[left] @ points[others].T
            close[np.arange(len(left)), np.searchsorted(others, left)] = -2
            least = np.partition(close, len(others) - count, axis=1)[:, len(others) - count]
            rows, columns = np.nonzero(close >= least[:, None] - ROUNDING)
            one, other = left[rows], others[columns]
            apart = _half_chord(lat[one], lon[one], lat[other][:, None], lon[other][:, None])[:, 0]
            ranked = np.lexsort((columns, apart, rows))
            best = ranked[np.searchsorted(rows, np.arange(len(left)))[:, None] + np.arange(count)]
            angle = 2 * np.arcsin(np.sqrt(np.clip(apart[best], 0, 1)))
            # Everything not looked at lies at least this far north or south.
            south = lat[left] - lat[order[low - 1]] if low else np.full(len(left), np.inf)
            north = lat[order[high]] - lat[left] if high < len(lat) else np.full(len(left), np.inf)
            done = (angle.max(axis=1) < np.minimum(south, north)) | (high - low == len(lat))
            places[left[done]], km[left[done]] = other[best[done]], EARTH_KM * angle[done]
            left, tried = left[~done], 4 * tried
    return places, km


def compare_with_nearest(departures: DataFrame, count: int) -> DataFrame:
    """Add ``neighbours``, ``reach_km`` and ``difference`` to rows of ``metric``, ``date``, ``id``, ``latitude``,
    ``longitude`` and ``departure``, one for each station, metric and date.

    ``difference`` is the departure less the median of those of the ``count`` nearest other stations on the
    same date, or of all others if there are fewer. The rows of a date meet in one task: at most one for
    each station and metric. A task takes one date after the other.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in departures.schema)}, neighbours int, reach_km double, difference double"

    def compared(rows: pa.Table, starts: list[int]) -> pa.RecordBatch:
        """The rows of whole dates, each date and metric from one of ``starts`` on."""
        latitude, longitude, departure = (rows[name].to_numpy() for name in ("latitude", "longitude", "departure"))
        found, reach, difference = np.zeros(len(rows), np.int32), np.full(len(rows), np.nan), np.full(len(rows), np.nan)
        for first, last in zip(starts, [*starts[1:], len(rows)]):
            if last - first > 1:
                day = slice(first, last)
                places, km = nearest(latitude[day], longitude[day], count)
                found[day], reach[day] = places.shape[1], km[:, -1]
                difference[day] = departure[day] - np.median(departure[day][places], axis=1)
        columns = [*(column.combine_chunks() for column in rows.columns), pa.array(found)]
        columns += [pa.array(values, mask=found == 0) for values in (reach, difference)]
        return pa.RecordBatch.from_arrays(columns, [*rows.column_names, "neighbours", "reach_km", "difference"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            date, metric = rows["date"].cast(pa.int32()).to_numpy(), rows["metric"].combine_chunks().dictionary_encode().indices.to_numpy()
            starts = [0, *(np.flatnonzero((np.diff(date) != 0) | (np.diff(metric) != 0)) + 1).tolist()]
            # The last date may go on in the next batch.
            if len(starts) > 1:
                yield compared(rows.slice(0, starts[-1]), starts[:-1])
            held = rows.slice(starts[-1])
        if held:
            yield compared(held, [0])

    return departures.repartition("date").sortWithinPartitions("date", "metric", "id").mapInArrow(run, schema)
