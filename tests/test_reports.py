"""Tests for report contents on two reference games (one letter per attempt) and text rendering."""

from typing import NamedTuple

import pytest

from streamtally.operators.leaderboard import (
    best_and_worst,
    build_report,
    count_outcomes,
)
from streamtally.streaming.reports import render_report
from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df


class Game(NamedTuple):
    labels: str
    successes: set[int]
    # Expected (attempt count, success %, fail %, top five as "key successes/attempts rate").
    reports: list[tuple[int, float, float, str]]


LONG_GAME = Game(
    "GFGVGFUSGGGJVFGLFLSEGLFESSGGLEGUSUELGSGLSVLFUFUFUF"
    "GGVUEFSJVJJEJULFSSLLUEGJJFJLLFUSVLGLLJUFLSSGEUSVGL"
    "SVVFGSJLJEUVGVSUSUJSVUEUVVVLSFUFGJJVUUULVSUEFL",
    {21, 36, 52, 53, 55, 57, 61, 73, 78, 83, 107, 136},
    [
        (21, 0.0, 100.0, "G 0/8 0.0, F 0/4 0.0, V 0/2 0.0, L 0/2 0.0, S 0/2 0.0"),
        (36, 2.8, 97.2, "L 1/5 20.0, G 0/11 0.0, S 0/5 0.0, F 0/5 0.0, E 0/4 0.0"),
        (51, 3.9, 96.1, "G 1/14 7.1, L 1/7 14.3, F 0/9 0.0, S 0/7 0.0, U 0/6 0.0"),
        (66, 10.6, 89.4, "G 1/15 6.7, F 1/11 9.1, L 1/8 12.5, U 1/8 12.5, E 1/6 16.7"),
        (
            81,
            11.1,
            88.9,
            "L 2/12 16.7, J 2/8 25.0, G 1/16 6.2, F 1/13 7.7, U 1/10 10.0",
        ),
        (96, 10.4, 89.6, "L 3/16 18.8, J 2/9 22.2, G 1/18 5.6, F 1/14 7.1, U 1/12 8.3"),
        (
            110,
            10.0,
            90.0,
            "L 4/18 22.2, J 2/11 18.2, G 1/20 5.0, F 1/15 6.7, U 1/12 8.3",
        ),
        (
            126,
            8.7,
            91.3,
            "L 4/18 22.2, J 2/12 16.7, G 1/21 4.8, U 1/17 5.9, F 1/15 6.7",
        ),
        (
            141,
            8.5,
            91.5,
            "L 4/20 20.0, U 2/21 9.5, J 2/14 14.3, G 1/22 4.5, V 1/17 5.9",
        ),
    ],
)
SHORT_GAME = Game(
    "JVFVSVVVUVGGFSLVSSSFEEFEFGVJFFFELJVVGUJJLSELJSJFUF"
    "SUJGGSELVFSGJFJGEEGJJELLVGSFFJVUJJSJEEELJLFU",
    {5, 7, 17, 43},
    [
        (22, 13.6, 86.4, "V 2/7 28.6, S 1/5 20.0, F 0/3 0.0, E 0/2 0.0, G 0/2 0.0"),
        (37, 8.1, 91.9, "V 2/10 20.0, S 1/5 20.0, F 0/8 0.0, E 0/4 0.0, G 0/4 0.0"),
        (52, 7.7, 92.3, "V 2/10 20.0, S 1/8 12.5, L 1/4 25.0, F 0/10 0.0, J 0/7 0.0"),
        (67, 6.0, 94.0, "V 2/11 18.2, S 1/10 10.0, L 1/5 20.0, F 0/12 0.0, J 0/10 0.0"),
        (82, 4.9, 95.1, "V 2/13 15.4, S 1/11 9.1, L 1/7 14.3, F 0/14 0.0, J 0/13 0.0"),
    ],
)


def create_tally_df(spark, outcomes):
    return count_outcomes(
        create_df(spark, outcomes, "label string, is_valid boolean"), ["label"]
    )


@pytest.mark.parametrize(
    ("game", "known"),
    [(game, known) for game in (LONG_GAME, SHORT_GAME) for known in game.reports],
)
def test_reports_match_reference_ignoring_tie_order(spark, game, known):
    total = known[0]
    leaders = [leader.split() for leader in known[3].split(", ")]
    outcomes = [
        (label, i in game.successes) for i, label in enumerate(game.labels[:total])
    ]
    counts_df = create_tally_df(spark, outcomes)
    overall, *detail_rows = build_report(counts_df, "label").orderBy("place").collect()
    assert (overall.attempts, overall.success_pct, overall.fail_pct) == known[:3]
    top_rows = [row for row in detail_rows if row.section == "top"]
    top_stats = [
        [f"{row.successes}/{row.attempts}", str(row.success_pct)] for row in top_rows
    ]
    assert top_stats == [leader[1:] for leader in leaders]
    scores = {
        label: f"{successes}/{attempts}"
        for label, attempts, successes in collect_rows(counts_df)
    }
    assert all(scores[label] == score for label, score, _ in leaders)


def test_report_text(spark):
    outcomes = [("Riverfox", i < 2) for i in range(7)] + [
        ("Moonfox", i < 1) for i in range(5)
    ]
    assert render_report(
        build_report(create_tally_df(spark, outcomes), "label")
    ).splitlines() == [
        "Overall: total=12  success=3 (25.0%)  fail=9 (75.0%)",
        "Most successful:  Riverfox  (successes=2, attempts=7, rate=28.6%)",
        "Least successful: Moonfox  (successes=1, attempts=5, rate=20.0%)",
        "",
        "Top 5 by successes:",
        "- Riverfox   attempts=7     successes=2     rate= 28.6%",
        "- Moonfox    attempts=5     successes=1     rate= 20.0%",
        "",
        "Riverfox  | ████████████████████████████████████████ | 2 (28.6%)",
        "Moonfox   | ████████████████████                     | 1 (20.0%)",
    ]


def test_empty_report_shows_zeros_and_placeholder(spark):
    lines = render_report(
        build_report(create_tally_df(spark, []), "label")
    ).splitlines()
    assert lines[0] == "Overall: total=0  success=0 (0.0%)  fail=0 (0.0%)"
    assert lines[-1] == "(no data yet)"


def test_best_and_worst_handles_single_key_and_empty_input(spark):
    single_key_df = best_and_worst(create_tally_df(spark, [(None, True)]), "label")
    assert_rows(single_key_df, [("best", None, 1, 1), ("worst", None, 1, 1)])
    assert_rows(best_and_worst(create_tally_df(spark, []), "label"), [])
