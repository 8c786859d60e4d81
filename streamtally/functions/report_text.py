"""Text formatting for leaderboard reports and stall alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, repeat

from streamtally.functions.columns import ColumnOrName, as_column
from streamtally.functions.numeric import normalize_json_number, safe_percent
from streamtally.functions.text import pad_right

# Line format strings, padding widths and the bar chart glyph.
RANKING_LINE_FORMAT = "- %s  attempts=%-4d  successes=%-4d  rate=%5.1f%%"
BAR_LINE_FORMAT = "%s | %s | %d (%.1f%%)"
TOTALS_LINE_FORMAT = "total=%d  success=%d (%.1f%%)  fail=%d (%.1f%%)"
BEST_WORST_LINE_FORMAT = "%s  (successes=%d, attempts=%d, rate=%.1f%%)"
STALL_LINE_FORMAT = "STALL DETECTED at %s: Temp stable at %s°F over last %d readings."
LABEL_WIDTH = 9
BAR_WIDTH = 40
BAR_GLYPH = "█"


def format_ranking_line(
    label: ColumnOrName, attempts: ColumnOrName, successes: ColumnOrName
) -> Column:
    """Format a fixed-width ranking row. Longer values widen the line and are never truncated."""
    rate = safe_percent(successes, attempts)
    return format_string(
        RANKING_LINE_FORMAT, pad_right(label, LABEL_WIDTH), attempts, successes, rate
    )


def format_bar_line(
    label: ColumnOrName,
    attempts: ColumnOrName,
    successes: ColumnOrName,
    bar_len: ColumnOrName,
    width: int = BAR_WIDTH,
) -> Column:
    """Format a bar chart row: label, bar, successes and success rate."""
    bar = pad_right(repeat(lit(BAR_GLYPH), as_column(bar_len)), width)
    rate = safe_percent(successes, attempts)
    return format_string(
        BAR_LINE_FORMAT, pad_right(label, LABEL_WIDTH), bar, successes, rate
    )


def format_totals_line(attempts: ColumnOrName, successes: ColumnOrName) -> Column:
    """Format the total attempt count with a breakdown of successes and failures."""
    failures = as_column(attempts) - as_column(successes)
    success_pct = safe_percent(successes, attempts)
    fail_pct = safe_percent(failures, attempts)
    return format_string(
        TOTALS_LINE_FORMAT, attempts, successes, success_pct, failures, fail_pct
    )


def format_best_worst_line(
    label: ColumnOrName, attempts: ColumnOrName, successes: ColumnOrName
) -> Column:
    """Format the most or least successful label with its counts and success rate."""
    rate = safe_percent(successes, attempts)
    return format_string(BEST_WORST_LINE_FORMAT, label, successes, attempts, rate)


def format_stall_line(
    time: ColumnOrName, temperature_text: ColumnOrName, window_size: ColumnOrName
) -> Column:
    """Format a stall alert message. ``temperature_text`` is a JSON numeric literal."""
    return format_string(
        STALL_LINE_FORMAT, time, normalize_json_number(temperature_text), window_size
    )
