from datetime import timedelta
from itertools import groupby, pairwise, product

from tests.brute_force import basics as b


def rolling_range(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        for i, row in enumerate(rows):
            window = [reading.temperature for reading in rows[max(0, i - 4) : i + 1]]
            yield row.reading_id, smoker_id, len(window), min(window), max(window), max(
                window
            ) - min(window)


def detect_stalls(db):
    return [
        (row.reading_id, smoker_id, row.taken_at, row.temperature, 5)
        for smoker_id, rows in b.group_readings_by_smoker(db).items()
        for row, stalled in b.flag_stalls(rows)
        if stalled
    ]


def detect_stalls_single_series(db):
    rows = sorted(b.readings(db), key=lambda row: b.nulls_first_key(row.cook_id))
    return [
        (seq, row.reading_id, rows[seq - 4].reading_id, row.temperature)
        for seq, (row, stalled) in enumerate(b.flag_stalls(rows))
        if stalled
    ]


def stall_episodes(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        for stalled, episode in groupby(b.flag_stalls(rows), lambda pair: pair[1]):
            ids, timestamps, temps = zip(
                *((r.reading_id, r.taken_at, r.temperature) for r, _ in episode)
            )
            if stalled:
                bounds = min(timestamps), max(timestamps), min(temps), max(temps)
                yield smoker_id, ids[0], ids[-1], len(ids), *bounds


def stall_parameter_sweep(db):
    series = [
        [row.temperature for row in rows]
        for rows in b.group_readings_by_smoker(db).values()
    ]
    for size, threshold in product([3, 5, 10, 20], [0.2, 0.5, 2.0]):
        alert_counts = [
            sum(b.stall_flags(values, size, threshold)) for values in series
        ]
        n_full_windows = sum(len(values[size - 1 :]) for values in series)
        yield size, threshold, n_full_windows, sum(alert_counts), sum(
            n > 0 for n in alert_counts
        )


def stalls_by_time_window(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        for row in rows:
            window_start = row.taken_at - timedelta(minutes=10)
            window = [
                reading
                for reading in rows
                if window_start <= reading.taken_at <= row.taken_at
            ]
            temps = [reading.temperature for reading in window]
            time_span = row.taken_at - min(reading.taken_at for reading in window)
            if (
                len(window) >= 5
                and time_span >= timedelta(minutes=5)
                and max(temps) - min(temps) < 2
            ):
                yield row.reading_id, smoker_id, row.taken_at, len(window), max(
                    temps
                ) - min(temps)


def cook_summary(db):
    for cook_id, rows in b.group_by(b.readings(db), lambda row: row.cook_id).items():
        timestamps = [row.taken_at for row in rows]
        max_temp = max(row.temperature for row in rows)
        alerts = [
            (row.taken_at, row.temperature)
            for row, stalled in b.flag_stalls(rows)
            if stalled
        ]
        stall_stats = (
            len(alerts),
            *(alerts or [(None, None)])[0],
            b.percent(len(alerts), len(rows)),
        )
        if cook_id is not None:
            yield cook_id, len(rows), min(timestamps), max(
                timestamps
            ), max_temp, *stall_stats


def smooth_temperature(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        ewma = None
        for row in rows:
            ewma = row.temperature if ewma is None else (row.temperature + 2 * ewma) / 3
            yield row.reading_id, smoker_id, row.temperature, ewma


def resample_cook_curves(db):
    valid_readings = [
        r
        for r in b.readings(db)
        if r.cook_id is not None and 32 <= r.temperature <= 300
    ]
    for cook_id, rows in b.group_by(valid_readings, lambda row: row.cook_id).items():
        temp_by_ts = {row.taken_at: row.temperature for row in reversed(rows)}
        yield from (
            (cook_id, ts, temp_by_ts[ts], False)
            for ts in temp_by_ts
            if not ts.second + ts.microsecond
        )
        for start, end in pairwise(sorted(temp_by_ts)):
            minute = start.replace(second=0, microsecond=0) + timedelta(minutes=1)
            while minute < end <= start + timedelta(minutes=30):
                weight = (minute - start) / (end - start)
                yield cook_id, minute, temp_by_ts[start] + (
                    temp_by_ts[end] - temp_by_ts[start]
                ) * weight, True
                minute += timedelta(minutes=1)
